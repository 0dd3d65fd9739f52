"""Corpus operators against plain versions, on small made-up rows with nulls, empty texts and repeated rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fwlens.llm import (
    fingerprints, mixing, near_duplicates, packing, quality, repeats, secrets, sharding, token_counts, tokens, top_k,
    toxicity,
)

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, shard int"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdeghiklmnoprst", k=rng.randint(2, 7))) for _ in range(words))


def rows() -> list[tuple]:
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(60, 300)) for _ in range(40)]
    passage = prose(rng, 60)
    texts += [f"{prose(rng, 70)} {passage} {prose(rng, 30)}" for _ in range(3)]
    near = texts[0].split()
    texts += [" ".join([*near[:-1], "changed"]), texts[1], texts[1], None, "", " \n ", "two words", "x" * 150_000]
    made = [(i, text, "en" if i % 3 else None, "s", 0, 0.0, 0) for i, text in enumerate(texts)]
    return [*made, made[5], (None, "no id here", "en", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def text_rows():
    return [(r[0], r[1] or "") for r in rows()]


def test_binomial_tail_is_exact():
    assert quality.chance_of_so_few(1, 3, 0.5) == pytest.approx(0.5)
    assert quality.chance_of_so_few(0, 100, 0.02) == pytest.approx(0.98**100)
    assert quality.strictest_cutoff((3, 2, 1), (0, 0, 60), 1000, 0.02, 0.01) == 2
    assert quality.strictest_cutoff((3, 2), (0, 0), 10, 0.02, 0.01) is None


def test_quality_keeps_every_row_and_good_documents(spark, docs, empty):
    labels = spark.createDataFrame([(i, 1) for i in range(40)] + [(None, 1), (1, None)], "doc_id long, quality int")
    judged = quality.rated_documents(docs, labels).select("doc_id", "quality.*").collect()
    assert len(judged) == len(rows())
    assert all(r.kept for r in judged if r.doc_id is not None and r.doc_id < 40)
    assert quality.rated_documents(docs, labels.limit(0)).count() == len(rows())
    assert quality.rated_documents(empty, labels).count() == 0
    assert quality.measure("a b c a b c\na\na") == (8, 8, 0, 1, 7, 3, 0)


def test_quality_rules_apply_with_few_hundred_good_documents(spark):
    rng = random.Random(6)
    sizes = {"aa": 240, "bb": 240, "cc": 230, "dd": 230, "ee": 100}
    texts = [(lang, prose(rng, 60)) for lang, n in sizes.items() for _ in range(n)]
    # Made-up junk: a symbol after every word.
    texts += [(lang, prose(rng, 60).replace(" ", " # ")) for lang in sizes]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id long, lang string, text string")
    good = sum(sizes.values())
    labels = spark.createDataFrame([(i, int(i < good)) for i in range(len(texts))], "doc_id long, quality int")
    judged = quality.rated_documents(docs, labels).select("doc_id", "lang", "quality.kept").collect()
    assert all(r.kept for r in judged if r.doc_id < good)
    assert {r.lang for r in judged if r.doc_id >= good and r.kept} == {"ee"}


def test_tokens_equal_the_tokenizer():
    plain = Tokenizer.from_file(TOKENIZER)
    texts = ["a  b\n\n c", "it's <|endoftext|> x", "", "\t tab \u00e4 m\u00b23 ?..  ", " " * 5000 + "x", "\x1c" + " " * 5000]
    ids = lambda: [plain.encode(text, add_special_tokens=False).ids for text in texts]
    found = lambda **how: [np.frombuffer(ids, "<u4").tolist() for ids in tokens.encode(TOKENIZER, texts, **how)]
    assert found() == ids()
    plain.encode_special_tokens = True
    assert found(special=False) == ids()


def test_very_long_runs_of_blanks_have_tokens():
    whole = tokens.encode(TOKENIZER, ["a" + " " * 3_000_000 + "b"])[0]
    assert len(whole) == 4 * 3_000_001


def test_packing_round_trip(docs, empty):
    pieces = packing.packed(docs, TOKENIZER, with_ids=True).collect()
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    whole = Counter((i, tokens.encode(TOKENIZER, [text])[0] + packing.END_OF_TEXT) for i, text in text_rows())
    for (doc_id, ids), times in whole.items():
        own = [p for p in pieces if p.doc_id == doc_id]
        assert sorted((p.start, bytes(p.ids)) for p in own) == sorted(
            (at // 4, ids[at : at + 8192]) for at in range(0, len(ids), 8192) for _ in range(times)
        )
    assert packing.packed(empty, TOKENIZER).count() == 0


def test_best_filling_is_the_closest():
    counts = np.zeros(21, int)
    counts[[11, 7, 5, 3]] = 1, 1, 2, 1
    chosen = packing.best_filling(counts, 20)
    assert sum(length * n for length, n in chosen.items()) == 19 and chosen[11] == 1


def test_secrets_follow_constants():
    # Invented credentials.
    text = 'base = "q8Zt31LmPx"\nservice_password_hash := base\ntitle = "hello there"\npassword: abcdef12'
    found = secrets.find_secrets(text)
    assert [(kind, text[a:b]) for kind, a, b in found] == [("literal", "q8Zt31LmPx"), ("assign", "password: abcdef12")]
    assert "q8Zt" not in secrets.redact(text) and "hello there" in secrets.redact(text)


@pytest.mark.parametrize("line", [
    # Invented credentials.
    'db_password: str = "S3cr3tX9"', 'db_password: Optional[str]="S3cr3tX9"', "db_password: str | None = 'S3cr3tX9'",
    'const DB_PASSWORD: &\'static str = "S3cr3tX9";', 'let dbPassword: string = "S3cr3tX9"',
    'os.environ["DB_PASSWORD"] = "S3cr3tX9"', "$config['db_password']='S3cr3tX9';", 'db_password\t=\t"S3cr3tX9"',
    'db_password:\t"S3cr3tX9"', 'base: str = "S3cr3tX9"\ntable[base] = "hello"\ndb_password: str = base',
])
def test_secrets_in_typed_subscript_and_tabbed_assignments(line):
    assert "S3cr3tX9" in [line[a:b] for kind, a, b in secrets.find_secrets(line) if kind == "literal"]
    assert "S3cr3tX9" not in secrets.redact(line)


def test_secrets_read_no_type_into_plain_values():
    # Invented credentials.
    for line, value in (("pwd: user=Q8zt31Lm", "user=Q8zt31Lm"), ("pwd: Q8zt31Lm = note", "Q8zt31Lm")):
        assert [line[a:b] for _, a, b in secrets.find_secrets(line)] == [value]
    assert secrets.find_secrets('if table["token"] == "Q8zt31Lm": stop') == []


def test_shards_are_exact_and_whole(docs, empty):
    dealt = sharding.shuffled_into_shards(docs, shards=4, rows_per_block=5).collect()
    slots: dict[int, list[int]] = {}
    for r in dealt:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert Counter((r.doc_id, r.text) for r in dealt) == Counter((r[0], r[1]) for r in rows())
    assert sharding.shuffled_into_shards(empty).count() == 0


def test_split_counts_has_the_right_mean():
    rng = np.random.default_rng(1)
    drawn = np.array([sharding.split_counts(rng, np.array([60, 30, 10]), 50) for _ in range(2000)])
    assert (drawn.sum(axis=1) == 50).all() and np.abs(drawn.mean(axis=0) - [30, 15, 5]).max() < 0.3


def test_repeats_equal_brute_force(docs, empty):
    texts = [text.encode() for _, text in text_rows()]
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    expected = Counter()
    for (doc_id, _), t in zip(text_rows(), texts, strict=True):
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = True
        expected[doc_id, hashlib.md5(np.frombuffer(t, np.uint8)[~gone].tobytes()).hexdigest()] += 1
    cut = repeats.without_repeats(docs).collect()
    assert Counter((r.doc_id, hashlib.md5(r.kept).hexdigest()) for r in cut) == expected
    assert repeats.without_repeats(empty).count() == 0
    assert repeats.difference_cover(repeats.COVER, repeats.PERIOD)


def test_different_passages_with_equal_fingerprints_stay(spark):
    # Made up for the test: swapping the letters of each pair leaves the polynomial fingerprint as it is.
    block = lambda a, b: "".join((a, b)[i.bit_count() % 2] for i in range(32))
    one = "".join(block(a, b) for a, b in ("2I", "us", "w;", "Y8")) + "z" * 72
    other = "".join(block(b, a) for a, b in ("2I", "us", "w;", "Y8")) + "z" * 72
    data, bounds = fingerprints.joined([one.encode(), other.encode()])
    same = fingerprints.of_spans(fingerprints.running_sums(data), bounds[:-1], bounds[1:])
    assert one != other and same[0] == same[1]
    texts = [one, other, one[:-1] + "!", other[:-1] + "!"]  # almost whole copies, so that all places are looked at
    cut = repeats.without_repeats(spark.createDataFrame(enumerate(texts), "doc_id long, text string"))
    assert {r.doc_id: bytes(r.kept).decode() for r in cut.collect()} == dict(enumerate(texts))


def test_near_duplicates_and_one_of_each(docs, empty):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert found[43].class_id == found[0].class_id == 0 and found[43].n_links == 1
    assert {found[i].class_id for i in (1, 44, 45)} == {1} and found[1].n_links == 2
    assert found[46].n_links == found[47].n_links == found[2].n_links == 0
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter({r[0] for r in rows()} - {43, 44, 45})
    assert near_duplicates.one_of_each(empty).count() == 0


def test_one_of_each_keeps_unrelated_texts_with_null_or_equal_ids(spark):
    rng = random.Random(8)
    a, b, c, d = (prose(rng, 80) for _ in range(4))
    made = [(None, a), (None, b), (None, f"{b} end"), (7, c), (7, d), (8, d)]
    kept = near_duplicates.one_of_each(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert len(kept) == 4 and {r.text for r in kept} - {f"{b} end"} >= {a, c, d}
    assert [r.doc_id for r in kept if r.text in (c, d)] == [7, 7]


def test_token_totals_follow_changes_and_replays(spark, docs, tmp_path):
    store = token_counts.TokenTotals(spark, str(tmp_path / "totals"))
    row = lambda i, n, source="s": (i, source, "en", "v1", n)
    new = lambda *r: spark.createDataFrame(r, "doc_id long, source string, lang string, tokenizer string, n_tokens long")
    totals = lambda: {r.source: (r.n_docs, r.n_tokens) for r in store.totals().collect()}
    store.commit(0, new(row(1, 10), row(2, 5), row(None, 1)))
    for _ in range(2):
        store.commit(1, new(row(1, 7, "t")), deleted=spark.createDataFrame([(2,), (9,)], "doc_id long"))
        assert totals() == {"s": (1, 1), "t": (1, 7)}
    assert token_counts.counted(docs, TOKENIZER, "v1").count() == len(rows())


def test_toxicity_learns_from_marked_and_other_texts(spark, empty):
    rng = random.Random(1)
    texts = [prose(rng, 40) + (" vilezorg grubnatz" if i % 5 == 0 else "") for i in range(1500)]
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 1500, 2)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels, F.col("doc_id") < 1000)
    scores = {r.doc_id: r.score for r in toxicity.with_scores(docs, *model).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 5 == 0) for i in range(1000, 1500)]) > 0.97
    assert toxicity.with_scores(empty, *toxicity.learn(empty, labels.limit(0), F.lit(True))).count() == 0


def test_mixture_meets_its_targets(spark):
    rng = random.Random(2)
    texts = [prose(rng, 50) + (" quillfrost" if i % 2 else " emberwick") for i in range(600)]
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string")
    labelled = spark.createDataFrame([(i, "ice" if i % 2 else "fire") for i in range(400)], "doc_id long, domain string")
    mixed = mixing.mixed_documents(docs, labelled, {"ice": 0.7, "fire": 0.3})
    total = lambda d: F.sum(F.col("n_tokens") * F.col("rate") * F.col("part")[d])
    ice, fire, least = mixed.agg(total("ice"), total("fire"), F.min("rate")).first()
    assert ice / (ice + fire) == pytest.approx(0.7, abs=0.01) and least >= 0
    assert mixing.drawn(mixed).columns == ["doc_id", "text"]


def test_best_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, rng.normal(0, 0.2, 16).round(1).tolist()) for i in range(300)]
    odd = [(300, None), (301, [None] * 16), (302, [float("nan")] * 16), (303, vectors[7][1])]
    frame = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<float>")
    whole = frame.select("vec_id", top_k.whole_numbers(F.col("embedding")).alias("vector"))
    found = top_k.best_inner_products(whole, F.col("vec_id") % 20 == 0, k=5, vectors_per_block=100).collect()
    x = {r.vec_id: np.array(r.vector) for r in whole.collect() if r.vector is not None}
    for q in [i for i in x if i % 20 == 0]:
        best = sorted((-int(x[q] @ v), i) for i, v in x.items() if i != q)[:5]
        own = sorted((r["rank"], r.score, r.vec_id) for r in found if r.query_id == q)
        assert own == [(k + 1, -score, i) for k, (score, i) in enumerate(best)]


def test_joining_constants_over_and_over_stays_small():
    # Invented credentials.
    text = 'a = "q8Zt31LmPx"\n' + "a = a + a\n" * 3000 + "service_password_hash := a\n"
    assert [text[start:end] for _, start, end in secrets.find_secrets(text)] == ["q8Zt31LmPx"]
    text = 's = "q8Zt31LmPx"\n' + 's = s + "abc"\n' * 20_000 + "service_password_hash := s\n"
    assert len(secrets.find_secrets(text)) == 20_001
