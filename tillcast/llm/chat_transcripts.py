"""Parse raw chat transcripts into role-labeled turns and render them in a canonical format (ChatML).

Lines are labeled with a hidden Markov model (HMM). Each state encodes a role and whether the line starts or continues
a turn. The model observes only structural features: the speaker marker, if any, the line length and the surrounding
context. Viterbi decoding can therefore assign roles to unknown speakers and to turns with missing markers, and does
not split a turn at a quoted marker.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    inline,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
)

from tillcast.llm import transcript_lines as cues
from tillcast.llm.kernels import with_kernel_columns, sizes_to_offsets, sanitize_text
from tillcast.llm.transcript_lines import FEATURE_SIZES, ROLES, parse_transcript_lines

# State 2r starts a turn of role r and state 2r + 1 continues it. The extra transition row is the initial state.
N_STATES = 2 * len(ROLES)
OPENING = slice(0, None, 2)
CONTINUING = slice(1, None, 2)
ALLOWED_TRANSITIONS = np.array(
    [
        [dst % 2 == 0 or dst // 2 == src // 2 for dst in range(N_STATES)]
        for src in range(N_STATES + 1)
    ]
)
FEATURE_OFFSETS = sizes_to_offsets(FEATURE_SIZES)

# Attributing part of a turn to the wrong speaker is worse than missing a turn. Where markers alternate as expected,
# starting an unmarked turn therefore requires this many times the usual evidence.
CAUTION = 20

# Emission smoothing: the pseudo-count of lines added to each state from the pooled distribution, and a probability floor.
BORROWED_LINES = 10
MIN_PROBABILITY = 1e-4

TURNS_SCHEMA = "array<struct<role: string, content: string>>"
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Delimiters in content are escaped with a space inside each bracket. Those that already look escaped get one more.
ESCAPABLE_DELIMITER_PATTERN = r"<( *\|im_(?:start|end)\| *)>"
ESCAPED_DELIMITER_PATTERN = re.compile(r"< ( *\|im_(?:start|end)\| *) >")


@dataclass(frozen=True)
class TranscriptModel:
    """An HMM over transcript lines, stored as transition and emission log probabilities."""

    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray | float = 0.0) -> TranscriptModel:
        """Build a model by adding observed counts to the prior.

        ``counts`` has one column per state, with the transition rows followed by the feature rows.

        The prior trusts markers, expects user and assistant to alternate, and is otherwise uniform. Events with zero
        prior probability, such as a marker starting another role's turn, remain impossible regardless of the counts.

        To keep rare states from becoming the most likely explanation for outliers, emissions are smoothed toward the
        distribution over all lines, and cue counts for continuation lines are pooled across roles.
        """
        counts = np.broadcast_to(
            counts, (N_STATES + 1 + FEATURE_OFFSETS[-1], N_STATES)
        ).copy()
        transitions, cue_table, *feature_tables = np.split(
            counts, N_STATES + 1 + FEATURE_OFFSETS[:-1]
        )
        cue_table[:, CONTINUING] = cue_table[:, CONTINUING].sum(axis=1, keepdims=True)
        transitions = (transitions + _build_transition_prior()) * ALLOWED_TRANSITIONS
        cue_table = _normalize_counts(
            (cue_table + _build_cue_prior()) * (_build_cue_prior() > 0)
        )
        cue_table[
            cues.INTACT * cues.N_SPACINGS : (cues.INTACT + 1) * cues.N_SPACINGS, OPENING
        ] /= CAUTION
        pooled_probs = [
            _normalize_counts(table.sum(axis=1, keepdims=True) + MIN_PROBABILITY)
            for table in feature_tables
        ]
        feature_tables = [
            _normalize_counts(table + BORROWED_LINES * pooled) + MIN_PROBABILITY
            for table, pooled in zip(feature_tables, pooled_probs)
        ]
        with np.errstate(divide="ignore"):
            return cls(
                np.log(_normalize_counts(transitions.T).T),
                np.log(np.vstack([cue_table, *feature_tables])),
            )

    def best_states(self, features: np.ndarray) -> list[int]:
        """Return the Viterbi path for an (n_lines, n_features) array. Ties go to the lower state index."""
        log_likelihoods = self.emissions[features + FEATURE_OFFSETS[:-1]].sum(axis=1)
        scores = self.transitions[-1] + log_likelihoods[0]
        backpointers = np.zeros(log_likelihoods.shape, np.int8)
        for i in range(1, len(log_likelihoods)):
            path_scores = scores[:, None] + self.transitions[:-1]
            backpointers[i], scores = (
                path_scores.argmax(axis=0),
                path_scores.max(axis=0) + log_likelihoods[i],
            )
        path = [int(scores.argmax())]
        for prev_states in backpointers[:0:-1]:
            path.append(int(prev_states[path[-1]]))
        return path[::-1]

    def parse(self, transcript: str) -> list[dict[str, str]]:
        is_canonical = transcript.startswith(TURN_START)
        text = transcript if is_canonical else transcript.replace("\r\n", "\n")
        if not (lines := parse_transcript_lines(text)):
            return []
        states = self.best_states(np.array([line.features for line in lines]))
        turns = []
        for start, stop in pairwise(
            [*(i for i, state in enumerate(states) if state % 2 == 0), len(lines)]
        ):
            content = text[lines[start].start : lines[stop - 1].stop].strip()
            content = (
                ESCAPED_DELIMITER_PATTERN.sub(r"<\1>", content)
                if is_canonical
                else content
            )
            turns.append({"role": ROLES[states[start] // 2], "content": content})
        return turns


def fit_transcript_model(
    labeled_df: DataFrame, text_col: str = "text", openings_col: str = "openings"
) -> TranscriptModel:
    """Fit the HMM by counting transitions and emissions in labeled transcripts.

    ``openings_col`` lists each turn's first ``line`` (zero-based) and ``role``.

    Each transcript is counted twice: once as is, and once augmented with blank lines between the lines of each turn.
    This keeps the model from learning that a blank line always signals a new speaker.

    A transcript is skipped if its text or openings are null, any role is null or unknown, or its first non-blank line
    does not start a turn. Rows are not deduplicated. Empty input returns the prior.
    """

    def count_batch_events(batch: pa.Array) -> dict:
        counters = (_count_events(*row) for row in batch.to_pylist())
        return {"events": [list(counter.items()) for counter in counters]}

    encoded_openings = transform(
        openings_col,
        lambda turn: concat_ws(" ", turn["line"], coalesce(turn["role"], lit("?"))),
    )
    kernel_input = concat(
        array(sanitize_text(text_col)), coalesce(encoded_openings, array())
    )
    events_df = with_kernel_columns(
        labeled_df,
        kernel_input,
        count_batch_events,
        "events array<struct<cell: int, n: long>>",
    ).select(inline("events"))
    counts = np.zeros((N_STATES + 1 + FEATURE_OFFSETS[-1], N_STATES))
    for cell, n in events_df.groupBy("cell").sum("n").collect():
        counts.flat[cell] = n
    return TranscriptModel.from_counts(counts)


def parse_transcripts(
    df: DataFrame, model: TranscriptModel | None = None, text_col: str = "text"
) -> DataFrame:
    """Add a ``turns`` array of (``role``, ``content``) structs and its canonical text form, ``rendered``.

    Transcripts may use speaker markers at the start of lines or chat template delimiters. Parsing ``rendered``
    round-trips to the same turns. Each row is decoded independently as a single sequence, regardless of length, so
    duplicate rows are kept and give identical results. Only markers, delimiters and whitespace around turns are removed.

    Null, empty and blank texts have no turns and render as an empty string. Existing ``turns`` and ``rendered``
    columns are overwritten. Empty input returns an empty DataFrame.
    """
    model = model or TranscriptModel.from_counts()

    def parse_batch(texts: pa.Array) -> dict:
        return {"turns": [model.parse(transcript) for transcript in texts.to_pylist()]}

    return with_kernel_columns(
        df, sanitize_text(text_col), parse_batch, f"turns {TURNS_SCHEMA}"
    ).withColumn("rendered", render_chatml(col("turns")))


def format_conversations(
    messages_df: DataFrame,
    model: TranscriptModel | None = None,
    key: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Aggregate messages into one row per conversation, of any length, with ``key``, ``turns`` and ``rendered``.

    Common role aliases are accepted, and null or unknown roles are inferred from the surrounding turns. Messages are
    deduplicated and sorted by ``order_col``, nulls first, with ties broken by role and text. Null text is treated as
    empty. Each message with a null key becomes its own conversation. Other columns are ignored. Empty input returns
    an empty DataFrame.
    """
    role_name = regexp_replace(coalesce(role_col, lit("")), r"\P{L}", "")
    message = struct(
        col(order_col).alias("order"),
        role_name.alias("role"),
        sanitize_text(text_col).alias("content"),
    )
    normalized_df = messages_df.select(col(key).alias("key"), message.alias("message"))
    grouped_df = (
        normalized_df.dropna(subset="key")
        .groupBy("key")
        .agg(sort_array(collect_set("message")).alias("messages"))
    )
    conversations_df = grouped_df.union(
        normalized_df.filter("key IS NULL").select("key", array("message"))
    )
    parsed_df = parse_transcripts(
        conversations_df.select("key", render_chatml(col("messages")).alias("text")),
        model,
    )
    return parsed_df.select(col("key").alias(key), "turns", "rendered")


def render_chatml(turns: Column) -> Column:
    """Render turns as ChatML, escaping delimiters in the content to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        content = regexp_replace(
            coalesce(turn["content"], lit("")), ESCAPABLE_DELIMITER_PATTERN, "< $1 >"
        )
        return concat(
            lit(TURN_START), turn["role"], lit("\n"), content, lit(f"{TURN_END}\n")
        )

    return array_join(transform(turns, render_turn), "")


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=0)


def _build_transition_prior() -> np.ndarray:
    system, user, assistant = range(N_STATES)[OPENING]
    weights = np.where(np.arange(N_STATES) % 2, 8.0, 1.0) * ALLOWED_TRANSITIONS
    weights[[system, system + 1, assistant, assistant + 1, N_STATES], user] = weights[
        [user, user + 1], assistant
    ] = 8
    weights[N_STATES, system] = 3
    return weights


def _build_cue_prior() -> np.ndarray:
    weights = np.zeros((cues.N_CUES, N_STATES))
    role_match_weights = 10 * np.eye(len(ROLES))
    weights[cues.NAMED : cues.STRANGER, OPENING] = weights[
        cues.DELIMITED : cues.UNNAMED, OPENING
    ] = role_match_weights
    # Assume the first unknown speaker is the user and the second is the assistant.
    weights[cues.STRANGER : cues.DELIMITED, OPENING] = [
        [0.01, 5, 0.01],
        [0.01, 0.01, 5],
        [0.01, 1, 1],
    ]
    weights[: cues.DELIMITED, CONTINUING] = weights[cues.INTACT :, OPENING] = 0.01
    weights[cues.UNNAMED, OPENING] = 1
    weights[cues.INTACT :, CONTINUING] = 10
    return np.repeat(weights, cues.N_SPACINGS, axis=0) / cues.N_SPACINGS


def _count_events(transcript: str, *openings: str) -> Counter:
    """Count transitions and emissions in a labeled transcript and its blank-line-augmented copy, by flat matrix index."""
    role_by_line = {
        line: role for line, _, role in (opening.partition(" ") for opening in openings)
    }
    raw_lines = transcript.replace("\r\n", "\n").split("\n")
    lines = parse_transcript_lines("\n".join(raw_lines))
    states = [N_STATES]
    event_counts = Counter()
    if not (
        lines
        and str(lines[0].number) in role_by_line
        and set(role_by_line.values()) <= set(ROLES)
    ):
        return event_counts
    for line in lines:
        role = role_by_line.get(str(line.number))
        states.append(2 * ROLES.index(role) if role else states[-1] | 1)
    augmented_lines = parse_transcript_lines(
        "\n".join(
            text if str(i) in role_by_line else f"\n{text}"
            for i, text in enumerate(raw_lines)
        )
    )
    row_offsets = (N_STATES + 1 + FEATURE_OFFSETS[:-1]).tolist()
    for variant in (lines, augmented_lines):
        for line, (prev_state, state) in zip(variant, pairwise(states), strict=True):
            row_indices = [
                prev_state,
                *(
                    offset + value
                    for offset, value in zip(row_offsets, line.features, strict=True)
                ),
            ]
            event_counts.update(row * N_STATES + state for row in row_indices)
    return event_counts
