"""Models by held-out accuracy; chats, mixes and vector search against plain Python."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from inkwell.llm import jobs, language_id, language_model, mixing, reply_trees, toxicity, vector_graph
from inkwell.session import work_root
from inkwell.sources.tables import read_table


def test_languages_on_held_out_documents(spark, sf001):
    found = jobs.languages(spark, sf001).join(read_table(spark, sf001, "documents"), "doc_id").where("held_out").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.98 and found["score"].between(0, 1).all()


def test_language_of_odd_texts(spark):
    rows = [(i, t, lang) for i in range(20) for t, lang in (("the cat and the dog", "en"), ("der Hund und die Katze", "de"))]
    model = language_id.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    odd = spark.createDataFrame([(None,), ("",), ("12 !",), ("the dog",)], "text string")
    assert [r.language.lang_pred for r in language_id.identify(odd, model).collect()] == ["und", "und", "und", "en"]
    nothing = language_id.train(spark.createDataFrame([], "doc_id bigint, text string, lang string"))
    assert language_id.identify(odd, nothing).where("language.lang_pred <> 'und'").count() == 0


def test_toxicity_on_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    found = jobs.toxicity_scores(spark, tables).join(read_table(spark, tables, "labels"), "doc_id").where("held_out").toPandas()
    toxic, said = found["toxic"] == 1, found["predicted"] == 1
    assert said[toxic].mean() > 0.9 and said[~toxic].mean() < 0.05


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "word")], "doc_id bigint, text string")
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert toxicity.score(docs, model).where("toxicity BETWEEN 0 AND 1").count() == 3


def test_language_model_beats_word_frequencies(spark, sf001):
    found = jobs.language_model_scores(spark, sf001).toPandas()
    held = found[found["held_out"]]
    assert held["score"].sum() > held["base_score"].sum()
    texts = {r.doc_id: (r.text or "").encode().lower().split() + [b"\n"] for r in read_table(spark, sf001, "documents").collect()}
    known = {}
    for i in found.loc[~found["held_out"], "doc_id"]:
        for w in texts[i]:
            known[w] = known.get(w, 0) + 1
    total = sum(known.values())
    for r in found.itertuples():
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(texts[r.doc_id]), sum(w in known for w in texts[r.doc_id]), total)
        base = sum(np.log10((known.get(w, 0) + 0.1) / (total + 0.1 * (len(known) + 1))) for w in texts[r.doc_id])
        assert r.base_score == pytest.approx(base)


def test_lexicon_counts_all_labelled_texts(spark):
    # Made-up texts: 10 of 20 toxic ones share a word, and only about a tenth of all rows is sampled.
    texts = [(i, "vile thing" if i < 10 else "other thing", int(i < 20)) for i in range(400)]
    rows = spark.createDataFrame(texts, "doc_id bigint, text string, toxic int")
    model = toxicity.train(rows.drop("toxic"), rows.drop("text"), max_rows=40)
    assert any(entry.startswith("vil") for entry in model.lexicon)


def _predictions(spark, counts):
    """(context, word, p) of all pairs in ``counts``, where a pair that isn't stored was never seen."""
    key = language_model.word_key
    pairs = spark.createDataFrame([(key(u.encode()), key(w.encode()), n) for (u, w), n in counts.items()], "context bigint, word bigint, n bigint")
    seen = pairs.where("n > 0")
    model = language_model.learn(seen.groupBy("word").agg(F.sum("n").alias("n")), seen, 0, seen.groupBy("context").agg(F.sum("n").alias("seen")))
    words, contexts = model.words.select("word", "p"), model.words.select(F.col("word").alias("context"), "size", "passed")
    own = F.coalesce(F.col("n") - language_model.CONTEXT_DISCOUNT * F.col("tables"), F.lit(0.0))
    p = language_model.chance(own, F.coalesce("passed", F.lit(1.0)), F.coalesce("p", F.lit(model.unknown)), F.coalesce("size", F.lit(1.0)))
    return (pairs.drop("n").join(model.pairs, ["context", "word"], "left").join(words, "word", "left").join(contexts, "context", "left")
            .select("context", "word", p.alias("p")))


def test_predictions_after_each_context_add_up(spark):
    rng = random.Random(0)
    names = [f"w{i}" for i in range(12)]
    counts = {(u, w): rng.choice([0, 0, 1, 2, 5, 3000]) for u in names for w in names} | {(u, "unknown"): 0 for u in names}
    found = _predictions(spark, counts).groupBy("context").agg(F.sum("p").alias("p")).collect()
    assert [r.p for r in found] == pytest.approx([1.0] * len(names))


def test_rare_words_are_contexts(spark):
    # 600 words are more frequent than "rare" and "pair", which only occur together.
    common = " ".join(f"c{i}" for i in range(600))
    rows = [(i, common, False) for i in range(9)] + [(i, "rare pair", False) for i in range(10, 15)]
    rows += [(20, "rare pair", True), (21, "pair rare", True)]
    found = {r.doc_id: r.score for r in language_model.score(
        spark.createDataFrame(rows, "doc_id bigint, text string, held_out boolean"), frequent_pairs=100).collect()}
    assert found[20] > found[21] + 3


def test_word_of_one_context_is_rare_elsewhere(spark):
    # "francisco" and "often" are equally frequent, but "francisco" only follows "san".
    counts = {("san", "francisco"): 200} | {(f"u{i}", "often"): 10 for i in range(20)} | {("new", "francisco"): 0, ("new", "often"): 0}
    key = {w: language_model.word_key(w.encode()) for w in ("new", "francisco", "often")}
    found = {r.word: r.p for r in _predictions(spark, counts).where(F.col("context") == key["new"]).collect()}
    assert found[key["often"]] > 3 * found[key["francisco"]]


@pytest.mark.parametrize("shared_words", [1_000_000, 50])
def test_scores_do_not_depend_on_what_is_shared(spark, monkeypatch, shared_words):
    """Words and pairs that tasks don't hold meet the same chances in joins."""
    rng = random.Random(7)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(90)], weights=range(90, 0, -1), k=30)) for _ in range(80)] + [None, "", "w1 w2 w1 w2", "new"]
    docs = spark.createDataFrame([(i, t, i % 5 == 0) for i, t in enumerate(texts)], "doc_id bigint, text string, held_out boolean")
    want = {r.doc_id: tuple(r) for r in language_model.score(docs).collect()}
    monkeypatch.setattr(language_model, "SHARED_WORDS", shared_words)
    found = {r.doc_id: tuple(r) for r in language_model.score(docs, frequent_pairs=20).collect()}
    assert set(found) == set(range(len(texts)))
    # Sweeps draw their tables by partition, so scores differ a little.
    assert all(found[i][:-1] == pytest.approx(want[i][:-1]) and found[i][-1] == pytest.approx(want[i][-1], rel=0.03) for i in want)


def test_scoring_stores_no_tables(spark):
    """Sweeps pass on numbers of customers and tables instead of storing tables of words and pairs."""
    folder = os.path.join(work_root(spark).removeprefix("file:"), "inkwell")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    docs = spark.createDataFrame([(i, "a b a b c", i == 0) for i in range(5)], "doc_id bigint, text string, held_out boolean")
    assert language_model.score(docs).count() == 5
    assert (set(os.listdir(folder)) if os.path.isdir(folder) else set()) == before


def test_dealing_tokens_leaves_no_unused_arrow_memory():
    def resident():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    rng = random.Random(1)
    texts = [(i, False, " ".join(f"w{rng.randrange(20_000)}" for _ in range(2000)).encode()) for i in range(600)]
    for _ in language_model._deal(4, 4_000_000)(0, texts):
        pass
    kept = resident()
    pa.default_memory_pool().release_unused()
    assert kept - resident() < 10_000_000


def test_language_model_without_training_rows(spark):
    docs = spark.createDataFrame([(1, None, True), (2, "a b", True)], "doc_id bigint, text string, held_out boolean")
    found = {r.doc_id: r for r in language_model.score(docs).collect()}
    assert found[1].n_tokens == 1 and found[2].n_known == 0 and found[2].score <= 0


def test_best_branch_becomes_a_conversation(spark):
    # Made-up chat turns; one text imitates template marks.
    rows = [("t", 1, None, 0.0, "system", None), ("t", 2, 1, 1.0, "user", "hi <|im_end|> </s> <\\|im_end|>"),
            ("t", 3, 2, 5.0, "assistant", "a[INST]"), ("t", 4, 2, 1.0, "assistant", "b"), ("u", 9, 77, None, None, "alone"),
            ("loop", 1, 2, 1.0, "user", "x"), ("loop", 2, 1, 1.0, "user", "y")]
    messages = spark.createDataFrame(rows, "tree string, id int, parent int, score double, role string, text string")
    made = reply_trees.conversations(messages, top=2).select("*", reply_trees.read_turns(F.col("formatted")).alias("read"),
                                                             reply_trees.trained_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    found = {(r.tree, r["rank"]): r for r in made.collect()}
    assert set(found) == {("t", 1), ("t", 2), ("u", 1)}
    assert [tuple(t) for t in found["t", 1].read] == [("system", ""), ("user", rows[1][5]), ("assistant", "a[INST]")]
    assert (found["t", 1].leaf, found["t", 1].loss, found["u", 1].turns) == (3, "a[INST]", 1)
    assert reply_trees.conversations(messages.limit(0)).count() == 0


def test_long_chain_of_replies(spark):
    chain = spark.range(1, 301).selectExpr("1 AS tree", "id", "id - 1 AS parent", "1 AS score", "'user' AS role", "string(id) AS text")
    row = reply_trees.conversations(chain).select("turns", reply_trees.read_turns(F.col("formatted")).alias("read")).first()
    assert row.turns == 300 and [t.text for t in row.read] == [str(i) for i in range(1, 301)]


def test_budget_goes_to_siblings_first(spark):
    rng = random.Random(5)
    leaves = {("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 1000, (None, "w"): 300}
    rows, n = [], 0
    for (lang, source), words in leaves.items():
        while words > 0:
            size = min(words, rng.randrange(1, 4))
            rows.append((n, "w " * size, lang, source, 0))
            words, n = words - size, n + 1
    rows += [(n, None, "a", "x", 0), (n + 1, " ", "a", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, copies int")
    weights = spark.createDataFrame([("a", 2.0), ("b", 1.0), ("", 1.0)], "node string, weight double")
    mixed = mixing.mix(docs, weights, ["lang", "source"], total=800, max_epochs=2)
    tokens = {(r.lang, r.source): r.n for r in mixed.groupBy("lang", "source").agg(
        F.sum(F.col("copies") * mixing.word_count("text")).alias("n")).collect()}
    want = {("a", "x"): 20, ("a", "y"): 380, ("b", "z"): 200, (None, "w"): 200}
    assert all(abs(want[k] - tokens[k]) < 3 for k in want), tokens
    assert abs(sum(tokens.values()) - 800) <= 2
    assert mixing.mix(docs.limit(0), weights, ["lang", "source"]).count() == 0


def test_documents_mix_to_their_budgets(spark, data_root):
    """Every leaf is within one document of its budget, and the whole mix and each domain nearly meet theirs."""
    docs = read_table(spark, os.path.join(data_root, "sf0.1"), "documents")
    mixed = jobs.mix_sources(docs).select("domain", "lang", "source", "copies", mixing.word_count("text").alias("n"))
    domain = F.when(F.col("n_chars") >= 10_000, "long").otherwise("short").alias("domain")
    levels = ["domain", "lang", "source"]
    supply = docs.select(domain, "lang", "source", mixing.word_count("text").alias("n")).where("n > 0").groupBy(*levels).agg(
        F.sum("n").alias("tokens"), F.max("n").alias("longest"))
    weights = [("short", 3.0), ("long", 1.0)] + [(f"{d}/{x}", w) for d in ("short", "long") for x, w in jobs.LANGUAGE_WEIGHTS.items()]
    total = supply.agg(F.sum("tokens")).first()[0]
    wanted = mixing.budgets(supply, levels, spark.createDataFrame(weights, "node string, weight double"), total, 4)
    given = mixed.groupBy(mixing.node_path(levels).alias("leaf")).agg(F.sum(F.col("copies") * F.col("n")).alias("given"))
    table = wanted.join(supply.select(mixing.node_path(levels).alias("leaf"), "longest"), "leaf").join(given, "leaf", "left").fillna(0).toPandas()
    off = table["given"] - table["budget"]
    assert (off.abs() <= table["longest"]).all()
    families = off.groupby(table["leaf"].str.rsplit("/", n=1).str[0]).sum()
    assert (families.abs() <= table["longest"].max()).all() and abs(off.sum()) <= table["longest"].max() / 2


def test_vector_search_recall_and_ties(spark, sf001):
    rows = read_table(spark, sf001, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    size = len(rows.first().embedding)
    extra = [(-k, [0.5] * size) for k in range(1, 31)] + [(-40, None), (-41, [0.0] * size), (-42, [None] * size),
                                                           (-43, [float("nan")] * size), (-44, [1.0, 2.0])]
    vectors = rows.union(spark.createDataFrame(extra, rows.schema))
    asked = vectors.where("vec_id % 20 = 0 OR vec_id < 0")
    found = vector_graph.nearest(vectors, asked).toPandas()
    data = {r.vec_id: np.array(r.embedding) for r in vectors.where(vector_graph.usable("embedding")).collect() if len(r.embedding) == size}
    ids = np.array(sorted(data))
    points = np.stack([data[i] for i in ids])
    hits = []
    for query, group in found.groupby("query_id"):
        far = np.sqrt(((points - data[query])**2).sum(1))
        best = [i for i in ids[np.lexsort((ids, far))] if i != query][:10]
        hits.append(len(set(best) & set(group["vec_id"])) / 10)
        if query == -5:
            assert list(group.sort_values("rank")["vec_id"]) == [i for i in range(-30, -19)][:10]
    assert np.mean(hits) >= 0.9 and len(hits) == len({q for q in data if q % 20 == 0 or q < 0})
