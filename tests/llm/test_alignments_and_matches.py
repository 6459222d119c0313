"""Token alignment, exact vector search and spelling variants against plain Python."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkwell.llm import pivot_search, spelling_variants, tokenizer_alignment
from inkwell.llm.common import saved

# Made-up texts, with odd white space, other scripts and strings that look like special tokens.
TEXTS = [
    (1, "The  cafés weren't open,\n\n naïve 日本 1234!"), (2, None), (3, ""), (4, "<s> </s> <|endoftext|> [INST] \t x "),
    (5, "a▁b"), (6, "unbelievable " * 300), (7, "The cafés opened"), (7, "The cafés opened"), (8, " "), (9, "aaaaaaaaa aaaaaaaa"),
]


@pytest.fixture(scope="module")
def vocabularies():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_alignment.read_vocabularies()


def plain_groups(v, a, b, text):
    """Groups of (A-ids, B-ids), and all links, from byte ranges of whole-text encodings."""
    own = f" {text or ''}".encode()
    a_ids, b_ids = a.encode(f" {text}", add_special_tokens=False).ids if text else [], b.encode(text or "")
    if not text or b"".join(v.a_bytes[i] for i in a_ids) != own or b"".join(v.b_bytes[i] for i in b_ids) != own:
        return [], [], 0, 0
    spans = []
    for ids, side in ((a_ids, v.a_bytes), (b_ids, v.b_bytes)):
        ends = np.cumsum([len(side[i]) for i in ids]).tolist()
        spans.append(list(zip([0, *ends], ends, ids)))
    links = [(x, y) for s, e, x in spans[0] for t, f, y in spans[1] if s < f and t < e]
    cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
    groups = [tuple([i for s, e, i in side if start <= s and e <= end] for side in spans) for start, end in zip([0, *cuts], cuts)]
    return groups, links, len(a_ids), len(b_ids)


@pytest.mark.parametrize("frequent_pairs", [1_000_000, 2])
def test_alignment_matches_byte_ranges(spark, vocabularies, frequent_pairs):
    rows = [(i, t, "x", 1) for i, t in TEXTS]
    aligned = saved(tokenizer_alignment.align(spark.createDataFrame(rows, "doc_id bigint, text string, groups string, n int"), vocabularies), "test")
    counts = tokenizer_alignment.count_pairs(aligned, vocabularies)
    found = tokenizer_alignment.with_pair_counts(aligned, counts, vocabularies, frequent_pairs).collect()
    a, b = vocabularies.load()
    plain = [(i, *plain_groups(vocabularies, a, b, t)) for i, t in TEXTS]
    n = Counter(link for _, _, links, _, _ in plain for link in set(links))
    best = defaultdict(int)
    for (x, _), c in n.items():
        best[x] = max(best[x], c)
    want = [(i, n_a, n_b, len(groups), ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups),
             sum(n[link] == best[link[0]] for link in links), sum(n[link] for link in links)) for i, groups, links, n_a, n_b in plain]
    assert sorted(map(tuple, found)) == sorted(want)


def test_alignment_of_an_empty_table(spark, vocabularies):
    aligned = saved(tokenizer_alignment.align(spark.createDataFrame([], "doc_id bigint, text string"), vocabularies), "test")
    assert tokenizer_alignment.with_pair_counts(aligned, tokenizer_alignment.count_pairs(aligned, vocabularies), vocabularies).count() == 0


@pytest.mark.parametrize("block_rows", [10_000, 40])
def test_exact_products_match_all_pairs(spark, block_rows):
    rng = np.random.default_rng(3)
    # Clusters of different lengths from the origin; a third of all rows are equal, and small numbers make many ties.
    points = rng.integers(-9, 9, (6, 5))[rng.integers(0, 6, 300)] * rng.integers(1, 4, (300, 1)) + rng.integers(-1, 2, (300, 5))
    points[::3] = points[0]
    rows = [(i, [float(x) for x in p], "x") for i, p in enumerate(points.tolist())]
    odd = [(500, None, "x"), (501, [1.0, None, 2.0, 3.0, 4.0], "x"), (502, [float("nan")] * 5, "x"), (503, [float("inf")] * 5, "x"),
           (None, [9.0] * 5, "x"), (504, [], "x"), (505, [7.0, 7.0], "x"), (506, [0.0] * 5, "x")]
    vectors = spark.createDataFrame(rows + rows[:9] + odd, "vec_id bigint, vector array<double>, score string")
    asked = vectors.where(F.col("vec_id") % 7 == 0)
    found = pivot_search.top_products(vectors, asked, k=8, pivots=12, block_rows=block_rows).collect()
    whole = {i: np.array(p) for i, p, _ in [*rows, odd[-1]]}
    want = []
    for i in (i for i in whole if i % 7 == 0):
        best = sorted((-float(whole[i] @ p), j) for j, p in whole.items() if j != i)[:8]
        want += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id bigint, vector array<double>")
    assert pivot_search.top_products(none, none).count() == 0


def one_edit_apart(u, v):
    if len(u) > len(v):
        u, v = v, u
    if len(u) == len(v):
        return sum(x != y for x, y in zip(u, v)) == 1
    return len(u) + 1 == len(v) and any(v[:i] + v[i + 1:] == u for i in range(len(v)))


@pytest.mark.parametrize("state_words", [5000, 3])
def test_variants_match_all_pairs(spark, state_words):
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 7))): rng.choice([1, 2, 3, 7, 7, 50]) for _ in range(400)}
    # A third of the words share their beginning.
    words |= {"prefixes" + "".join(rng.choices("ab", k=rng.randint(0, 6))): rng.randint(1, 40) for _ in range(200)}
    found = spelling_variants.variants(spark.createDataFrame(list(words.items()), "word string, n bigint"), state_words=state_words).collect()
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    form = {w: min(vs, key=lambda v: (-words[v], v), default=None) for w, vs in near.items()}
    form = {w: f if f is not None and words[f] >= 2 * words[w] else None for w, f in form.items()}

    def root(word):
        return word if form[word] is None else root(form[word])

    want = {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_words_are_counted_over_whole_texts(spark):
    texts = [("Élan élan ÉLAN naïve×x, naïve×x NAïVE×X", 1), (None, 1), ("", 2), ("word " * 3000 + "seldom", 1), ("seldom.seldom", 3)]
    found = spelling_variants.word_counts(spark.createDataFrame(texts, "text string, n int"), least_length=4)
    assert {tuple(r) for r in found.collect()} == {("word", 3000), ("naïve×x", 3), ("seldom", 3)}
    none = spelling_variants.word_counts(spark.createDataFrame([], "text string"))
    assert spelling_variants.variants(none).count() == 0
