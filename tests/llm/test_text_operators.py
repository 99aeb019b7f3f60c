"""Text operators against brute-force versions and odd rows. All texts, credentials and ids here are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeops.llm import (components, decontamination, line_dedup, neighbours, packing, quality, repeats, secrets,
                         simhash, toxicity)
from lakeops.llm.jobs import added_tokens, tokenizer_ranks

rng = random.Random(5)
WORDS = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyzéß") for _ in range(rng.randint(2, 8))) for _ in range(3000)]


def prose(n, seed):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


SCHEMA = "doc_id long, text string, lang string, source string, hits string, body string, h int, marks int, found int"


def table(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", "x", "y", 1, 2, 3) for i, t in texts], SCHEMA)


LONG = "\n".join(prose(12, 100 + n) for n in range(3000))
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, LONG), (5, prose(80, 1)), (5, prose(80, 1)), (6, prose(80, 1)), (None, prose(60, 2)),
       (7, "a"), (8, prose(60, 2))]


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD)


@pytest.fixture(scope="module")
def none(spark):
    return table(spark, [])


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def test_lines_of_later_copies_go(spark):
    a, b, c, d, e = (prose(6, n) for n in range(5))
    got = line_dedup.drop_repeated_lines(table(spark, [
        (1, "\n".join([a, b, c, d])), (2, "\n".join([e, a, b, c, d, e])), (3, "\n".join([a, b])), (4, "\n".join([e] * 7)), (5, "\n\n\n\n")]))
    text = {r["doc_id"]: r["text"].split("\n") for r in got.collect()}
    assert text == {1: [a, b, c, d], 2: [e, e], 3: [a, b], 4: [e] * 3, 5: [""] * 5}


def test_secrets_and_checksums():
    """Made-up credentials; the checksummed token is built here."""
    token = "ghp_" + "a1B2c3" * 5
    good, bad = token + secrets.checksum(token[4:]), token + "000000"
    text = f"é Password = 'hunter22' secret:abc AKIA{'Q' * 16} {'0f' * 12} {'0f' * 11} {good} {bad}"
    got = [(s["kind"], text[s["start"]:s["end"]]) for s in secrets.find_secrets(text, secrets.automaton())]
    assert got == [("assign", "Password = 'hunter22"), ("access", "AKIA" + "Q" * 16), ("hex", "0f" * 12), ("github", good)]
    r = random.Random(1)
    for _ in range(300):
        t = "".join(r.choice(["0af3", "9", "e", "x", " ", "é"]) for _ in range(60))
        assert sorted(secrets.hex_runs(t)) == [m.span() for m in re.finditer("[0-9a-f]{24,}", t)]


def test_benchmark_passages_in_the_original(spark):
    item = prose(14, 7)
    text = "Before! " + re.sub("[a-z]", lambda m: m[0].upper(), item).replace(" ", ", ") + " after"
    found = decontamination.find_passages(text, decontamination.build([(9, item), (10, "after")]))
    spans = {h["item_id"]: (h["first"], h["last"], text[h["start"]:h["end"]]) for h in found["hits"]}
    assert spans[9][:2] == (1, 14) and spans[10] == (15, 15, "after") and found["n_words"] == 16


@pytest.mark.parametrize("chars", [1_500_000, 300])
def test_benchmark_hits_equal_brute_force(spark, monkeypatch, chars):
    """Few different words, so windows overlap and items share them; also with a benchmark of several parts."""
    monkeypatch.setattr(decontamination, "AUTOMATON_CHARS", chars)
    r = random.Random(21)
    text = lambda n: "".join(r.choice(["a", "B", "é", "7"]) + r.choice([" ", "-", "\n"]) for _ in range(n))
    items = [(n, text(r.choice([3, 11, 14]))) for n in range(40)] + [(None, text(12)), (5, None), (6, "?")]
    docs = [(n, text(r.randint(0, 60))) for n in range(80)] + [(80, items[1][1]), (80, items[1][1]), (80, items[2][1]), (None, items[3][1] * 2), (81, None)]
    split = lambda t: re.findall("[0-9a-z\x80-\U0010ffff]+", (t or "").replace("B", "b"))
    expected = []
    for doc, t in docs:
        w, hit = split(t), set()
        for item, own in items:
            v = split(own)
            for window in {tuple(v[i:i + 10]) for i in range(max(1, len(v) - 9))} if v else ():
                hit |= {(item, k) for i in range(len(w) - len(window) + 1) if tuple(w[i:i + len(window)]) == window for k in range(i, i + len(window))}
        expected.append((str(doc), len(w), sorted((str(i), k) for i, k in hit)))
    got = decontamination.with_benchmark_hits(table(spark, docs), benchmark(spark, items)).collect()
    assert sorted((str(x["doc_id"]), x["n_words"], sorted((str(h["item_id"]), k) for h in x["hits"] for k in range(h["first"], h["last"] + 1))) for x in got) == sorted(expected)


def test_packing_is_exact_and_dense(spark):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [(i, prose(random.Random(i).randint(0, 900), i)) for i in range(60)] + [(60, "it's  \n\n 12x!  你好 \U0001f600"), (61, None),
              (62, "one  <|endoftext|> two<|endoftext|><|endoftext|>\n <|endoftext")]
    rows = packing.pack(table(spark, texts).coalesce(1), tokenizer_ranks(), length=512, added=added_tokens()).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        got.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    assert got == {i: plain.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts}
    fill = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == fill.get(r["sequence_id"], 0)
        fill[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(fill.values()) <= 512 and sum(fill.values()) >= 0.98 * 512 * len(fill)


def test_packing_takes_very_long_white_space():
    """The ids are those of the tokenizers library, whatever stands around the run."""
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = packing.encoder(tokenizer_ranks(), added_tokens())
    for run in (" " * 2_000_000, " \n" * 300_000, "\t" * 20_000 + "\n", "\u3000" * 15_000):
        for before, after in (("", ""), ("a", "b!"), ("x ", "<|endoftext|>"), ("it's", "'s"), ("<|endoftext|>", "\x1c9")):
            text = before + run + after
            assert packing.token_ids(text, tokens, added_tokens()) == plain.encode(text, add_special_tokens=False).ids, (run[:2], before, after)


def test_packing_mixes_a_table_stored_by_length(spark):
    """Long texts fill only with short ones from other partitions."""
    texts = [(i, prose(330 + i % 40, i)) for i in range(300)] + [(1000 + i, prose(60 + i % 20, i)) for i in range(900)]
    used = lambda table: packing.pack(table, tokenizer_ranks(), length=1400).agg(F.countDistinct("sequence_id"), F.count_distinct("doc_id")).first()
    stored, mixed = used(table(spark, texts).repartitionByRange(6, "doc_id")), used(table(spark, texts).coalesce(1))
    assert stored[1] == mixed[1] == len(texts) and stored[0] <= 1.01 * mixed[0] + 1


def test_simhash_groups_equal_all_pairs(spark):
    base = [prose(150, n) for n in range(12)]
    texts = [(i, base[i % 12] + " " + prose(i // 12, i)) for i in range(60)]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    group = {i: i for i, _ in texts}
    for _ in texts:
        for a in group:
            for b in group:
                if bin((got[a]["fp"] ^ got[b]["fp"]) & (2 ** 64 - 1)).count("1") <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: r["component_id"] for i, r in got.items()} == group and len(set(group.values())) < 60


def test_components_of_a_long_path(spark):
    nodes = list(range(40))
    random.Random(2).shuffle(nodes)
    links = spark.createDataFrame([*zip(nodes, nodes[1:]), (100, 101), (101, 100), (7, 7), (None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.components(links).collect()}
    assert got == {**dict.fromkeys(nodes, 0), 100: 100, 101: 100}


@pytest.mark.parametrize("gathered", [50_000, 2])
def test_repeated_bytes_equal_brute_force(spark, monkeypatch, gathered):
    monkeypatch.setattr(repeats, "GATHERED", gathered)
    shared = prose(70, 50)
    texts = [(1, prose(40, 1) + shared), (2, shared[:260] + prose(50, 2)), (3, prose(9, 3) + shared[100:] + shared[:220]), (4, "ab " * 200),
             (5, prose(90, 4)), (6, shared), (7, None)]
    raws = {i: (t or "").encode() for i, t in texts}
    starts = {}
    for i, raw in raws.items():
        for k in range(len(raw) - 199):
            starts.setdefault(raw[k:k + 200], []).append((i, k))
    for r in repeats.without_repeats(table(spark, texts)).collect():
        gone = {k + j for own in starts.values() if len(own) > 1 for i, k in own if i == r["doc_id"] for j in range(200)}
        assert bytes(r["kept"]) == bytes(x for n, x in enumerate(raws[r["doc_id"]]) if n not in gone)


def test_repeat_groups_hold_all_occurrences(spark):
    """Every group lists each place its bytes occur; the part that four texts share is one, though two share more."""
    shared = prose(120, 51)
    texts = [(1, prose(40, 1) + shared), (2, prose(30, 2) + shared + prose(20, 3)), (3, prose(9, 4) + shared[150:355] + prose(30, 5)),
             (4, shared[150:355]), (5, "ab " * 90), (6, prose(50, 6)), (7, None)]
    raws = {i: (t or "").encode() for i, t in texts}
    places = lambda q: {(i, k) for i, raw in raws.items() for k in range(len(raw) - len(q) + 1) if raw.startswith(q, k)}
    groups = {}
    for r in repeats.find_repeats(table(spark, texts)).collect():
        q = raws[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        groups.setdefault((r["repeat"], q), []).append((r["doc_id"], r["start"]))
    assert len({number for number, _ in groups}) == len({q for _, q in groups}) == len(groups)
    for (_, q), own in groups.items():
        assert len(own) == len(set(own)) > 1 and set(own) == places(q)
    core = shared[150:355].encode()
    assert {i for i, _ in places(core)} == {1, 2, 3, 4} and core in {q for _, q in groups}


def test_sections_follow_their_own_site(spark):
    """Two sites far apart whose sections are alike: a small section takes the level of its site."""
    r = random.Random(3)
    rows = [(site, section, min(1.0, max(0.0, r.gauss(level, 0.05)))) for site, level in (("a", 0.2), ("b", 0.8), (None, 0.5))
            for section, n in (("x", 400), ("y", 400), (None, 3)) for _ in range(n)]
    got = quality.site_posteriors(spark.createDataFrame(rows, "site string, section string, evidence double")).collect()
    assert len(got) == len(rows)
    for x in got:
        assert abs(x["section_prior"] - x["site_prior"]) < 0.01 and abs(x["site_prior"] - {"a": 0.2, "b": 0.8, None: 0.5}[x["site"]]) < 0.02


def test_neighbours_reach_the_exact_ones(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "RANGE", 400)
    x = np.random.default_rng(3).normal(size=(2000, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, [1.0])]
    got = {}
    for r in neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), every=20, k=10).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert sorted(got) == list(range(0, 2000, 20))
    found, x = 0, x.astype(float)
    for q, own in got.items():
        scores = x @ x[q]
        scores[q] = -np.inf
        found += len(set(np.argsort(-scores)[:10]) & {v for v, _ in own.values()})
        assert all(abs(scores[v] - s) < 1e-9 for v, s in own.values()) and sorted(own) == list(range(1, 11))
    assert found / (10 * len(got)) >= 0.9
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_neighbours_in_a_table_of_many_ranges(spark, monkeypatch):
    """One range on either side of a query's holds a few hundredths of the table on all curves together."""
    monkeypatch.setattr(neighbours, "RANGE", 40)
    x = np.random.default_rng(6).normal(size=(20_000, 16)).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest(rows, every=50, k=10).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    scores = x[::50].astype(float) @ x.T.astype(float)
    scores[np.arange(400), np.arange(0, 20_000, 50)] = -np.inf
    found = sum(len(got[50 * n] & set(order[:10].tolist())) for n, order in enumerate(np.argsort(-scores, axis=1)))
    assert found / 4000 >= 0.9, found


def test_equal_vectors_rank_by_id(spark, monkeypatch):
    """A third of the rows share one vector; each of them finds the smallest other ids."""
    monkeypatch.setattr(neighbours, "RANGE", 200)
    x = np.random.default_rng(4).normal(size=(1500, 8)).astype(np.float32)
    x[::3] = x[0] * 3
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = {}
    for r in neighbours.nearest(spark.createDataFrame(rows + rows[:30], "vec_id long, embedding array<float>"), every=20, k=5).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    assert sorted(got) == list(range(0, 1500, 20))
    for q in range(0, 1500, 60):
        assert [got[q][n] for n in range(1, 6)] == [i for i in range(0, 18, 3) if i != q][:5]


def test_one_document_of_each_group_stays(spark, sf_tiny):
    """Rows that share only an id are different documents; rows without an id go if a copy has one."""
    import corpus_pipeline
    a, b, c = (prose(80, n) for n in (71, 72, 73))
    docs = table(spark, [(1, a), (1, a), (1, b), (2, a), (None, b), (None, c), (None, c), (3, None)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf_tiny)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == sorted([(1, a), (1, b), (0, c), (3, "")])


def test_toxicity_on_held_out_texts(spark):
    """Toxic texts hold one of a few made-up stems."""
    stems = ["zorgl", "wuxqu", "krompf"]
    text = lambda i: prose(60, i) + (f" {stems[i % 3]}{WORDS[i % 3000][:3]} " + prose(20, i + 9000) if i % 5 == 0 else "")
    docs = table(spark, [(i, text(i)) for i in range(2400)])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1800)], "doc_id long, toxic int")
    model = toxicity.train_on(docs.filter("doc_id < 1800"), labels)
    held = toxicity.score(docs.filter("doc_id >= 1800"), model).select("doc_id", "toxicity").toPandas()
    toxic = held["doc_id"] % 5 == 0
    ranks = held["toxicity"].rank()[toxic]
    auc = (ranks.sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert auc > 0.97 and (held["toxicity"][~toxic] >= 0.7).mean() < 0.05
    assert toxicity.train_on(docs, labels.filter("toxic = 0"))["weights"] is None


def test_sparse_sites_follow_the_level_above(spark):
    rows = [("good", "en", 0.9)] * 200 + [("bad", "en", 0.1)] * 200 + [("bad", "de", 0.5), ("new", "en", 0.5), (None, None, 0.5)]
    rows = [(s, t, e + 0.05 * (n % 3 - 1)) for n, (s, t, e) in enumerate(rows)]
    got = {(r["site"], r["section"]): r for r in quality.site_posteriors(spark.createDataFrame(rows, "site string, section string, evidence double")).collect()}
    assert got["bad", "de"]["section_prior"] < 0.3 < got["new", "en"]["section_prior"] < 0.7 < got["good", "en"]["section_prior"]
    assert got["bad", "de"]["quality"] < got["new", "en"]["quality"] and (None, None) in got


def test_digest_columns_of_the_jobs(spark, sf_tiny, sf_small):
    from lakeops.llm import jobs
    docs = {r["doc_id"]: r["text"] for r in jobs.read(spark, sf_tiny, "documents").collect()}
    scan = jobs.secret_scan(spark, sf_small).collect()
    assert len(scan) == jobs.read(spark, sf_small, "documents").count() and sum(r["n_assign"] + r["n_hex"] for r in scan) > 0
    clean = jobs.repeated_bytes(spark, sf_tiny).filter("n_removed = 0").limit(5).collect()
    assert all(r["kept_sha256"] == hashlib.sha256(docs[r["doc_id"]].encode()).hexdigest() for r in clean)
    assert jobs.simhash_groups(spark, sf_tiny).filter(F.length("fingerprint") == 16).count() == len(docs)
