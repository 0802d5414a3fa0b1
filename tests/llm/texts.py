"""Synthetic texts and pure-Python reference implementations used to verify the operators."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

from tests.helpers import get_executed_plan
from tillcast.session import create_local_dataframe

# Null, empty and blank text, non-delimiting whitespace, control and non-BMP characters, and non-ASCII uppercase.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 ...",
    "one\N{NO-BREAK SPACE}word\N{EM SPACE}only\x1c\x85",
    "nul\x00byte and 😀 emoji\n\n\nnul\x00byte and 😀 emoji\n",
    "İSTANBUL ÉCOLE \N{KELVIN SIGN}elvin 日本語",
]


def generate_text(seed, n_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def documents(spark, texts):
    return create_local_dataframe(spark, enumerate(texts), "doc_id long, text string")


def collect_by_doc_id(df):
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def uses_python_udf(df):
    return bool(re.search("Python|Pandas|Arrow", get_executed_plan(df)))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def get_shingles(text, shingle_size):
    words = split_words(text)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def near_duplicate_components(texts, shingle_size):
    """Map each ID in an ID-to-text dict to (shingle count, minimum ID in its component) by comparing all pairs."""
    shingle_sets = {
        doc_id: get_shingles(lower_ascii(text), shingle_size)
        for doc_id, text in texts.items()
    }
    component_ids = {doc_id: doc_id for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if (
            left
            and right
            and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right))
        ):
            n_common = len(left & right)
            if (
                5 * n_common >= 4 * (len(left) + len(right) - n_common)
                and component_ids[left_id] != component_ids[right_id]
            ):
                min_root, max_root = sorted(
                    (component_ids[left_id], component_ids[right_id])
                )
                component_ids = {
                    doc_id: min_root if root == max_root else root
                    for doc_id, root in component_ids.items()
                }
    return {
        doc_id: (len(shingle_sets[doc_id]), component_ids[doc_id]) for doc_id in texts
    }


def compute_rule_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def merkle_leaf(fields):
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def merkle_tree(nodes, fanout):
    """Return the Merkle root and each node's proof: its left and right sibling hashes at each level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + fanout] for start in range(0, len(nodes), fanout)]
    root, parent_proofs = merkle_tree(
        [sha256("".join(group)) for group in groups], fanout
    )
    steps = [
        [("".join(group[:i]), "".join(group[i + 1 :])) for i in range(len(group))]
        for group in groups
    ]
    return root, [
        [step, *proof]
        for group_steps, proof in zip(steps, parent_proofs)
        for step in group_steps
    ]


def merkle_proofs(rows, fanout):
    """Return (leaf, subroot, root, proof) for each row. A row's first two fields must be its key and group."""
    leaves_by_group = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            row[1] is not None,
            row[1],
            row[0] is not None,
            row[0],
            merkle_leaf(row),
        ),
    ):
        leaves_by_group[row[1]].append(merkle_leaf(row))
    subtrees = [merkle_tree(leaves, fanout) for leaves in leaves_by_group.values()]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in subtrees], fanout)
    return [
        (leaf, subroot, root, leaf_proof + subroot_proof)
        for leaves, (subroot, leaf_proofs), subroot_proof in zip(
            leaves_by_group.values(), subtrees, subroot_proofs
        )
        for leaf, leaf_proof in zip(leaves, leaf_proofs)
    ]


def extract_letter_tokens(text):
    return re.findall("[a-zÀ-ÿ]+", lower_ascii(text))


def spelling_groups(counts):
    """Return (word, form, root, count, neighbor count, form count) rows using a single-character deletion index."""
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    neighbors = defaultdict(set)
    deletion_index = defaultdict(set)
    for word in counts:
        for position in range(len(word)):
            deletion_variant = word[:position] + word[position + 1 :]
            bucket = deletion_index[position, hash(deletion_variant)]
            for neighbor in bucket | ({deletion_variant} & counts.keys()):
                neighbors[word].add(neighbor)
                neighbors[neighbor].add(word)
            bucket.add(word)
    top_neighbors = {
        word: min(candidates, key=lambda neighbor: (-counts[neighbor], neighbor))
        for word, candidates in neighbors.items()
    }
    preferred_forms = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return sorted(
        (
            w,
            preferred_forms.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(preferred_forms.get(w)),
        )
        for w, n in counts.items()
    )
