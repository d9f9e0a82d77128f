"""Source divergence, target sampling and test-set search against brute force over made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from lakestar.llm import benchmark_matches, char_model, id_filter, mixture, source_divergence, target_sampling

SCHEMA = "doc_id long, text string, lang string, source string, item string, value long, spans string"


def made_up_texts(count: int, seed: int = 3) -> list[str | None]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 5))) for _ in range(60)]
    prose = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", ", ", "\n", "\n\n", "-7 "]) for _ in range(rng.randint(1, 80))) for _ in range(count)]
    return [*prose, prose[0], prose[0].upper(), "", None, " \n ", "7 8", "ÉÉ Éa\n\n", "aé " * 900, "漢字" * 500]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts(60)
    odd = [(None, "text without id a a", None, None), (5, "repeated id", "en", ""), (5, "repeated id", "en", ""), (900, "12", "alone", "x")]
    return [(i, t, ["en", "de", None][i % 3], ["a", "B", None, "é", "z"][i * i % 5]) for i, t in enumerate(texts)] + odd


@pytest.fixture(scope="module")
def documents(spark, rows):
    """Columns beyond the first four are not the operators' own, only named alike."""
    return spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def audit_by_hand(rows, min_documents, top_terms):
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    result = set()
    for lang in seen:
        kept = [t for t, n in seen[lang].items() if n >= min_documents]
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        groups[None] = sum(groups.values(), Counter())
        p = {s: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept} for s, c in groups.items()}
        for source in set(groups) - {None}:
            pairs = [(o, sum((p[source][t] - p[o][t]) ** 2 // p[o][t] for t in kept)) for o in groups if o not in (None, source)]
            usual = p[None]
            marks = [(t, (p[source][t] - usual[t]) ** 2 // usual[t]) for t in kept if groups[source][t] and p[source][t] > usual[t]]
            for part, found, limit in (("pair", pairs, None), ("term", marks, top_terms)):
                ordered = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:limit]
                result |= {(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(ordered)}
    return result


def test_source_audit(documents, rows, nothing):
    found = [tuple(r[c] for c in ("lang", "source", "part", "item", "value", "rank"))
             for r in source_divergence.audit_sources(documents, min_documents=3, top_terms=7).collect()]
    want = audit_by_hand(rows, 3, 7)
    assert len(found) == len(want) > 60 and set(found) == want
    assert source_divergence.audit_sources(nothing).count() == 0


def test_source_audit_without_any_kept_term(spark):
    frame = spark.createDataFrame([("one", "en", "a"), (None, "en", "b"), ("two", "en", "c")], "text string, lang string, source string")
    found = source_divergence.audit_sources(frame).collect()
    assert sorted((r.source, r.item, r.value, r["rank"]) for r in found) == [
        ("a", "b", 0, 1), ("a", "c", 0, 2), ("b", "a", 0, 1), ("b", "c", 0, 2), ("c", "a", 0, 1), ("c", "b", 0, 2)]


def test_shares_are_exact_for_large_counts():
    for count, total in ((10**13, 2 * 10**14), (2**47, 2**48), (0, 3), (2, 3), (0, 0)):
        assert source_divergence.share(count, total) == 1 + 10**9 * (count + 1) // max(total, 1)


def ranks_by_hand(rows, target, longest, percent, min_words, buckets):
    def words_and_features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    corpus, wanted = Counter(), Counter()
    for row in rows:
        corpus.update(words_and_features(row[1])[1])
    for text in target:
        wanted.update(words_and_features(text)[1])
    s_all, t_all = sum(corpus.values()) + buckets, sum(wanted.values()) + buckets
    result = []
    for doc_id, text, *_ in rows:
        words, found = words_and_features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        result.append([doc_id, len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    fit = sorted((r for r in result if r[1] >= min_words), key=lambda r: (-r[4], -1 if r[0] is None else r[0]))
    for rank, row in enumerate(fit[:len(fit) * percent // 100], 1):
        row[5] = rank
    return sorted(map(tuple, result), key=str)


@pytest.mark.parametrize("longest, min_words", [(1, 20), (3, 1)])
def test_target_sampling(spark, documents, rows, nothing, longest, min_words):
    target = [*made_up_texts(8, seed=4), "a b\nc"]
    frame = spark.createDataFrame([(t, 1) for t in target], "text string, weight int")
    options = {"percent": 35, "min_words": min_words, "longest": longest, "buckets": 500}
    found = target_sampling.importance_ranks(documents, frame, **options).collect()
    want = ranks_by_hand(rows, target, longest, 35, min_words, 500)
    assert sorted(map(tuple, found), key=str) == want
    assert sum(r[5] is not None for r in want) > 10
    assert target_sampling.importance_ranks(nothing, frame).count() == 0
    drawn = {r[0] for r in want if r[5]}
    kept = target_sampling.drawn_documents(documents, frame, **options)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == drawn


def test_sampling_towards_nothing(documents, nothing):
    assert target_sampling.importance_ranks(documents, nothing).count() == documents.count()


def found_by_hand(rows, items, size):
    def words_of(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    result = []
    for doc_id, text, *_ in rows:
        words, hit, found = words_of(text), set(), set()
        for item, item_text in items:
            item_words = words_of(item_text)
            for i in range(max(len(item_words) - size, 0) + 1 if item_words else 0):
                window = item_words[i:i + size]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found |= {str(item)} - {"None"}
        result.append((doc_id, len(words), sorted(hit), sorted(found)))
    return sorted(result, key=str)


@pytest.mark.parametrize("pattern_bytes", [1 << 23, 4000])
def test_benchmark_passages(spark, documents, rows, nothing, pattern_bytes):
    texts = [t for _, t, *_ in rows if t and len(t) > 150]
    items = [(1, texts[3][20:140]), (20, texts[4]), (3, "Text, WITHOUT"), (None, texts[5][:90]), (3, texts[6][30:200]), (4, None), (5, "?!"),
             (6, "b"), (7, texts[9][:60] + " not there"), (8, "aé " * 14), (9, "in none of them"), (20, texts[4])]
    frame = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_matches.find_items(documents, frame, words=6, pattern_bytes=pattern_bytes).collect()
    want = found_by_hand(rows, items, 6)
    for row in found:
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:]))
    assert sorted(((r.doc_id, r.n_words, [i for s in r.spans for i in range(s.start, s.end)], r["items"]) for r in found), key=str) == want
    assert sum(bool(r[2]) for r in want) > 8
    assert benchmark_matches.find_items(nothing, frame).count() == 0
    assert not any(r.spans for r in benchmark_matches.find_items(documents, nothing.withColumn("item_id", nothing.doc_id)).collect())


def test_columns_named_like_inner_ones_stay(spark):
    rows = [(i, f"plain words number {i} of a short text", "en", "ab"[i % 2], 1, 2, 3, 4, 5) for i in range(30)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, last int, whole int, of int, usual int, own_limit int")
    for found in (mixture.mix_sources(frame), char_model.quality_filter(frame, frame.select("doc_id"))):
        kept = found.select("last", "whole", "of", "usual", "own_limit").distinct().collect()
        assert found.count() >= 29 and [tuple(r) for r in kept] == [(1, 2, 3, 4, 5)]


def test_no_gram_is_impossible_after_little_text(spark):
    texts = spark.createDataFrame([("a few words",), ("Другие слова, 日本 a few more words",)], "text string")
    bits = [r.bits for r in char_model.train(texts, texts.where("text = 'a few words'")).collect()]
    assert len(bits) > 30 and np.isfinite(bits).all()


def perplexity_by_hand(trusted, texts):
    """Interpolated Kneser-Ney over 4-grams of characters, with modified discounts, written plainly."""
    def grams(text):
        return [("   " + text)[i:i + 4] for i in range(len(text))]

    orders = [Counter(g for t in trusted for g in grams(t))]
    while len(orders) < 4:
        orders.append(Counter(g[1:] for g in orders[-1]))
    alphabet, cuts = {c for t in texts for c in t}, []
    for order in orders:
        t = [1 + sum(n == k for n in order.values()) for k in (1, 2, 3, 4)]
        base = t[0] / (t[0] + 2 * t[1])
        cuts.append([0] + [min(max(k - (k + 1) * base * t[k] / t[k - 1], 0.05), k) for k in (1, 2, 3)])

    def chance(gram):
        if not gram:
            return 1 / len(alphabet)
        order, cut = orders[4 - len(gram)], cuts[4 - len(gram)]
        alike = [n for g, n in order.items() if g[:-1] == gram[:-1]]
        if not alike:
            return chance(gram[1:])
        free = sum(cut[min(n, 3)] for n in alike)
        return (order[gram] - cut[min(order[gram], 3)] + free * chance(gram[1:])) / sum(alike)

    return {t: 2 ** (-sum(math.log2(chance(g)) for g in grams(t)) / len(t)) for t in texts if t}


@pytest.mark.parametrize("frequent", [1 << 16, 5])
def test_perplexity_of_real_characters(spark, monkeypatch, frequent):
    monkeypatch.setattr(char_model, "FREQUENT", frequent)
    trusted = ["река под мостом и свет", "the river under the bridge", "река и мост", "川の下の光", "the light 😀"]
    texts = [*trusted, "екра опд мсотмо", "a river", "下の川", "река", "река", "", None, "x😀y"]
    frame = spark.createDataFrame([(t, hash(t)) for t in texts], "text string, text_key long")
    model = char_model.train(frame, spark.createDataFrame([(t,) for t in trusted], "text string"))
    found = {r.text_key: r.perplexity for r in char_model.perplexities(frame, model).collect()}
    want = perplexity_by_hand(trusted, [t for t in texts if t])
    assert found == pytest.approx({hash(t): p for t, p in want.items()})


def test_model_does_not_learn_texts_that_the_id_filter_lets_through(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(i, "en", "".join(rng.choices("abcdef gh"[i % 3:], k=60))) for i in range(60)]
    frame = spark.createDataFrame([*rows, (None, "en", "bad cab")], "doc_id long, lang string, text string")
    trusted = frame.where("doc_id < 20").select("doc_id")
    seen = []

    def train(texts, known, but):
        seen.append((known.count(), but.count()))
        return char_model_train(texts, known, but)

    char_model_train = char_model.train
    monkeypatch.setattr(char_model, "train", train)
    want = {r.doc_id: r.perplexity for r in char_model.quality_filter(frame, trusted, 1.0).collect()}
    monkeypatch.setattr(id_filter, "BITS", 5)  # a filter so small that most ids pass
    found = {r.doc_id: r.perplexity for r in char_model.quality_filter(frame, trusted, 1.0).collect()}
    assert found == pytest.approx(want) and len(want) >= 20
    assert seen[0] == (20, 0) and seen[1][1] > 0 and seen[1][0] - seen[1][1] == 20


@pytest.mark.parametrize("letters", ["абвгдежзийклмнопрстуфхцчшщ", "אבגדהוזחטיכלמנסעפצקרשת", "山川水火木金土日月人口目耳手足力大小中上下左右"])
def test_noise_is_rejected_in_any_script(spark, letters):
    rng = random.Random(4)
    words = ["".join(rng.choices(letters, k=5)) for _ in range(12)]
    good = [" ".join(rng.choices(words, k=80)) for _ in range(200)]
    bad = [" ".join("".join(rng.choices(letters, k=5)) for _ in range(80)) for _ in range(20)]  # noise made up for the test
    frame = spark.createDataFrame([(i, "xx", t) for i, t in enumerate(good + bad)], "doc_id long, lang string, text string")
    kept = {r.doc_id for r in char_model.quality_filter(frame, spark.range(150).withColumnRenamed("id", "doc_id")).collect()}
    assert len(kept) >= 190 and max(kept) < 200


def test_corpus_stage_rejects_noise_in_cyrillic(spark, tmp_out):
    rng = random.Random(5)
    letters = "абвгдежзийклмнопрстуфхцчшщ"
    words = ["".join(rng.choices(letters, k=5)) for _ in range(12)]
    # words differ in frequency, as in real text, so that texts differ in surprise
    texts = [" ".join(rng.choices(words, range(1, 13), k=80)) for _ in range(200)]
    texts += [" ".join("".join(rng.choices(letters, k=5)) for _ in range(80)) for _ in range(20)]  # noise made up for the test
    docs = spark.createDataFrame([(i, t, "ru", "web", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(i, 1, 0) for i in range(150)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_out}/labels.parquet")
    kept = char_model.keep_good_documents(spark, docs, tmp_out)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and len(ids) >= 190 and max(ids) < 200
