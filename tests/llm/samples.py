"""Synthetic texts and naive reference implementations of the operators."""

import random
import re
import string
from itertools import combinations

from riskloom.operators.columns import create_local_df

# Syllables for synthetic words, some containing multi-byte characters.
_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "nu",
    "pe",
    "ra",
    "si",
    "tö",
    "vé",
    "zu",
    "an",
    "or",
    "ße",
    "達",
)
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "É é x",
    "a\x00b",
    "😀" * 80,
    "x" * 3000,
    "la " * 400,
]


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_corpus(spark, texts, partitions=3):
    """Build a document DataFrame, assigning IDs from 0 unless ``texts`` is a dict keyed by ID."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_local_df(spark, rows, "doc_id long, text string").coalesce(partitions)


def make_corpus_with_edge_case_ids(spark, text):
    """Build a corpus with null or duplicate IDs and colliding column names. Valid IDs -7, 2 and 2 ** 40 hold ``text``."""
    rows = [(None, text), (-7, text), (-7, text), (2, None), (2, text), (2**40, text)]
    colliding_columns = "id int, count int, row int, start int, size int, component int, spans int, removed_spans int, kept int"
    return create_local_df(
        spark,
        [(*row, *range(9)) for row in rows],
        f"doc_id long, text string, {colliding_columns}",
    ).coalesce(2)


def collect_by_id(df):
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def build_shingles(words, width=5):
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def cluster_by_jaccard(sets):
    """Return the connected components formed by linking non-empty sets with a Jaccard similarity of at least 0.75."""
    pairs = combinations([key for key in sets if sets[key]], 2)
    return find_connected_components(
        sets,
        [
            (a, b)
            for a, b in pairs
            if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
        ],
    )


def find_repeated_spans(texts, window_size):
    """Return each document's merged spans of ``window_size``-byte windows that also occur earlier in the corpus."""
    seen, spans_by_id = set(), {}
    for doc_id in sorted(texts):
        data, spans = (texts[doc_id] or "").encode(), []
        for start in range(len(data) - window_size + 1):
            window = data[start : start + window_size]
            if window in seen and spans and start <= spans[-1]["end"]:
                spans[-1]["end"] = start + window_size
            elif window in seen:
                spans.append({"start": start, "end": start + window_size})
            seen.add(window)
        spans_by_id[doc_id] = spans
    return spans_by_id


def get_segments_outside_spans(text, spans):
    data = (text or "").encode()
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(data)]
    return [data[start:end] for start, end in zip(starts, ends, strict=True)]
