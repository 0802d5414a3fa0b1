"""Split a raw chat transcript into lines and extract structural features from each.

A label counts as a speaker marker only if it matches the transcript's marker style and set of speakers. Anything
else, such as ``Warning:``, a list item ``A:`` or a line of code, is treated as content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

ROLES = ("system", "user", "assistant")
SYSTEM, USER, ASSISTANT = range(len(ROLES))

# Speaker names for each role in common transcript formats.
STRONG_ROLE_ALIASES = (
    ("system", "sys", "système", "sistema", "система", "系统", "システム"),
    (
        "user",
        "human",
        "benutzer",
        "utilisateur",
        "usuario",
        "пользователь",
        "用户",
        "ユーザー",
        "사용자",
    ),
    (
        "assistant",
        "ai",
        "bot",
        "gpt",
        "assistent",
        "asistente",
        "ассистент",
        "助手",
        "アシスタント",
    ),
)
# Common words that identify a role when no strong alias does, in priority order.
WEAK_ROLE_ALIASES = (
    ("context",),
    ("customer", "instruction", "prompt", "question", "you", "q"),
    ("agent", "response", "answer", "model", "a"),
)
# Labels that introduce a remark and are never treated as speakers.
NON_SPEAKER_LABELS = (
    "note",
    "warning",
    "caution",
    "error",
    "important",
    "tip",
    "hint",
    "example",
    "step",
    "summary",
    "ps",
)

# Alias -> (role, rank). Lower ranks take priority, and all strong aliases have rank 0.
ROLE_BY_ALIAS = {
    name: (role, 0) for role, names in enumerate(STRONG_ROLE_ALIASES) for name in names
}
ROLE_BY_ALIAS |= {
    name: (role, rank)
    for role, names in enumerate(WEAK_ROLE_ALIASES)
    for rank, name in enumerate(names, 1)
}

_NAME_PATTERN = r"[^\W\d_]\w{0,23}(?: \w{1,24})?"
LABEL_PATTERN = re.compile(
    r"(?P<clock>[\[(]?\d\d?:\d\d(?::\d\d)?[\])]? )?"
    rf"(?:<\|?(?P<angled>{_NAME_PATTERN})\|?>|\[(?P<bracketed>{_NAME_PATTERN})\]:?|#{{1,6}} (?P<heading>{_NAME_PATTERN})[:：]"
    rf"|\*\*(?P<bold>{_NAME_PATTERN})(?:\*\*[:：]|[:：]\*\*)|(?P<plain>{_NAME_PATTERN}) ?[:：])"
)
CODE_FENCE = "```"

# Delimiters of common chat templates. A named group starts a turn for that role or name; other matches end a turn.
TEMPLATE_DELIMITERS = (
    re.compile(r"<\|im_start\|>(?P<name>\w*)|<\|im_end\|>"),
    re.compile(
        r"<\|start_header_id\|>(?P<name>\w*)<\|end_header_id\|>|<\|(?:eot_id|begin_of_text|end_of_text)\|>"
    ),
    re.compile(r"<start_of_turn>(?P<name>\w*)|<(?:end_of_turn|bos|eos)>"),
    re.compile(
        r"(?P<system>\[INST\]\s*<<SYS>>)|(?P<user>\[INST\]|<</SYS>>)|(?P<assistant>\[/INST\])|</?s>"
    ),
)

# Line cue codes. These three are base values, offset by role or by unknown speaker (first, second, any later).
NAMED, STRANGER, DELIMITED = 0, 3, 6
# A line that must start a turn but has no identified speaker, such as an unmarked first line.
UNNAMED = 9
# Unmarked lines, respectively: all markers alternate, markers are missing elsewhere, or one is missing in this segment.
INTACT, DAMAGED, GAP = 10, 11, 12
N_CUES = 13

N_SPACINGS = 4
N_LENGTH_CLASSES = 10
# Cardinality of each line feature: cue crossed with spacing, length bucket, trailing question mark.
FEATURE_SIZES = (N_CUES * N_SPACINGS, N_LENGTH_CLASSES, 2)


class Line(NamedTuple):
    """A non-blank line: its line number, the offsets of its content in the transcript, and its features."""

    number: int
    start: int
    stop: int
    features: tuple[int, ...]


class Label(NamedTuple):
    """A candidate speaker marker. ``style`` holds its format and whether it has a timestamp prefix."""

    style: tuple[str, bool]
    name: str
    length: int


def parse_transcript_lines(transcript: str) -> list[Line]:
    """Parse a transcript with LF line endings. In a chat template, each delimited turn counts as one line."""
    matches = [
        (match.start(), pattern)
        for pattern in TEMPLATE_DELIMITERS
        if (match := pattern.search(transcript))
    ]
    for start, pattern in sorted(matches, key=lambda pair: pair[0]):
        *preceding_lines, prefix = transcript[:start].split("\n")
        is_quoted = (
            prefix.strip()
            or _find_speakers(preceding_lines)
            or transcript.count(CODE_FENCE, 0, start) % 2
        )
        if not is_quoted and any(
            match.lastgroup for match in pattern.finditer(transcript)
        ):
            return list(_parse_delimited_turns(transcript, pattern))
    return list(_parse_labelled_lines(transcript))


def _extract_line_features(content: str, cue: int, spacing: int = 0) -> tuple[int, ...]:
    length_bucket = min(len(content).bit_length(), N_LENGTH_CLASSES - 1)
    return (
        cue * N_SPACINGS + spacing,
        length_bucket,
        content.rstrip().endswith(("?", "？")),
    )


def _parse_delimited_turns(transcript: str, pattern: re.Pattern) -> Iterator[Line]:
    """Yield a ``Line`` for the text after each opening delimiter and for any text outside a turn."""
    line_no = 0
    for delimiter, next_delimiter in pairwise(
        [None, *pattern.finditer(transcript), None]
    ):
        delimiter_start, start = delimiter.span() if delimiter else (0, 0)
        stop = next_delimiter.start() if next_delimiter else len(transcript)
        group = delimiter and delimiter.lastgroup
        content = transcript[start:stop].strip()
        name = delimiter[group].lower() if group == "name" else group
        if group or content:
            cue = (
                DELIMITED + ROLE_BY_ALIAS[name][0] if name in ROLE_BY_ALIAS else UNNAMED
            )
            yield Line(
                line_no,
                start,
                stop,
                _extract_line_features(content.partition("\n")[0], cue),
            )
        line_no += transcript.count("\n", delimiter_start, stop)


def _parse_labelled_lines(transcript: str) -> Iterator[Line]:
    """Yield each non-blank line. Spacing encodes whether a blank precedes it and whether one precedes most markers."""
    lines = transcript.split("\n")
    markers = _find_speakers(lines)
    after_blank = [True, *(not line.strip() for line in lines)]
    first_nonblank = after_blank.index(False) - 1 if transcript.strip() else None
    is_spaced = 2 * sum(after_blank[line_no] for line_no in markers) > len(markers)

    # One segment of lines precedes the first marker, and one follows each marker.
    segments = list(pairwise([None, *(cue for cue, _ in markers.values()), None]))
    has_gap = [
        before == after is not None or (before, after) == (SYSTEM, ASSISTANT)
        for before, after in segments
    ]
    first_marker_missing = (
        segments[0] in ((None, None), (None, ASSISTANT))
        and first_nonblank not in markers
    )
    default_cue = DAMAGED if first_marker_missing or any(has_gap) else INTACT

    start = segment = 0
    for line_no, line in enumerate(lines):
        if line.strip():
            segment += line_no in markers
            unmarked_cue = (
                UNNAMED
                if line_no == first_nonblank
                else GAP if has_gap[segment] else default_cue
            )
            cue, marker_length = markers.get(line_no, (unmarked_cue, 0))
            features = _extract_line_features(
                line[marker_length:], cue, 2 * is_spaced + after_blank[line_no]
            )
            yield Line(line_no, start + marker_length, start + len(line), features)
        start += len(line) + 1


def _find_speakers(lines: list[str]) -> dict[int, tuple[int, int]]:
    """Map line numbers to (cue, marker length) for labels that match the transcript's style and speakers."""
    if not (labels := _find_labels(lines)):
        return {}
    role_ranks = {
        line_no: ROLE_BY_ALIAS[label.name]
        for line_no, label in labels.items()
        if label.name in ROLE_BY_ALIAS
    }
    user_names = {
        labels[line_no].name
        for line_no, (role, _) in role_ranks.items()
        if role == USER
    }
    # "A" means "answer" when paired with "Q". Next to "B" it is a list item or one of two unknown speakers.
    is_qa = user_names & {"q", "question"} or not (
        user_names or any(label.name == "b" for label in labels.values())
    )
    for line_no, next_line_no in pairwise([*labels, None]):
        if labels[line_no].name == "a" and (
            not is_qa or (next_line_no and labels[next_line_no].name == "b")
        ):
            del role_ranks[line_no]

    def score_style(style: tuple[str, bool]) -> tuple[int, bool]:
        line_nos = [
            line_no for line_no, label in labels.items() if label.style == style
        ]
        roles = {
            role_ranks[line_no][0] for line_no in line_nos if line_no in role_ranks
        } - {SYSTEM}
        return len(roles), len({labels[line_no].name for line_no in line_nos}) > 1

    style = max(
        dict.fromkeys(label.style for label in labels.values()), key=score_style
    )
    cues = _assign_known_roles(labels, role_ranks, style)
    unknown = {
        line_no: label.name
        for line_no, label in labels.items()
        if label.style == style and line_no not in role_ranks
    }
    cues |= _assign_unknown_speakers(
        unknown, {USER, ASSISTANT} - set(cues.values()), is_timed=style[1]
    )
    return {
        line_no: (cues[line_no], labels[line_no].length) for line_no in sorted(cues)
    }


def _find_labels(lines: list[str]) -> dict[int, Label]:
    """Find labels outside closed code fences, by line number. Only a role alias may omit the space after its marker."""
    fences = [
        line_no for line_no, line in enumerate(lines) if line.count(CODE_FENCE) % 2
    ]
    code_lines = {
        line_no
        for first, last in zip(fences[::2], fences[1::2])
        for line_no in range(first + 1, last)
    }
    labels = {}
    for line_no, line in enumerate(lines):
        if line_no not in code_lines and (match := LABEL_PATTERN.match(line)):
            name = match[match.lastgroup].lower()
            end = match.end()
            has_separator = "：" in match[0] or not line[end : end + 1].strip()
            if (has_separator or name in ROLE_BY_ALIAS) and name.split()[
                0
            ] not in NON_SPEAKER_LABELS:
                labels[line_no] = Label(
                    (match.lastgroup, bool(match["clock"])), name, end
                )
    return labels


def _assign_known_roles(
    labels: dict[int, Label], role_ranks: dict[int, tuple[int, int]], style: tuple
) -> dict[int, int]:
    """Match each role to its best-ranked alias in ``style``, falling back to a strong alias in any style."""
    candidates = {}
    best_by_role = {}
    first_line_no = min(labels)
    for line_no, (role, rank) in role_ranks.items():
        is_other_style = labels[line_no].style != style
        if not rank or not (
            is_other_style or (role == SYSTEM and line_no != first_line_no)
        ):
            candidates[line_no] = role, is_other_style, rank
            best_by_role[role] = min(
                best_by_role.get(role, candidates[line_no]), candidates[line_no]
            )
    return {
        line_no: NAMED + candidate[0]
        for line_no, candidate in candidates.items()
        if candidate == best_by_role[candidate[0]]
    }


def _assign_unknown_speakers(
    names: dict[int, str], unassigned_roles: set[int], is_timed: bool
) -> dict[int, int]:
    """Accept unknown names as speakers only if a role is unassigned. They must recur, be timestamped or form a pair."""
    counts = Counter(names.values())
    candidates = [name for name, count in counts.most_common() if count > 1 or is_timed]
    if len(unassigned_roles) < 2:
        cues = {name: NAMED + role for name, role in zip(candidates, unassigned_roles)}
    else:
        speakers = (
            {*candidates, *dict(counts.most_common(2))}
            if len(counts) > 1
            else set(candidates)
        )
        ordered_speakers = (name for name in counts if name in speakers)
        cues = {
            name: STRANGER + min(index, DELIMITED - STRANGER - 1)
            for index, name in enumerate(ordered_speakers)
        }
    return {line_no: cues[name] for line_no, name in names.items() if name in cues}
