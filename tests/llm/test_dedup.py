"""Exact, near and repeated-span dedup against brute force, on texts made up here."""

import collections
import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from pedalcube.llm import exact_dedup, repeated_spans, simhash_dedup
from pedalcube.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept_id long, name string"


def documents(spark, texts):
    """One document per text, with extra columns whose names operators use themselves."""
    rows = [(i, text, "en", "s", len(text or ""), 7, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def rows(df, *columns):
    return [tuple(r) for r in df.orderBy("doc_id").select(*columns).collect()]


@pytest.mark.parametrize("keys", [exact_dedup.block_keys, lambda block, attempt: [F.length(block) % 3 if attempt == 0 else F.xxhash64(block), F.lit(0)]])
def test_exact_duplicates(spark, keys):
    texts = [None, "", "a", "b", "a", "xy" * 40, "xy" * 40 + "z", "xy" * 40, "é" * 33, "ab" * 8, "ab" * 9, "ab" * 8]
    found = exact_dedup.exact_duplicates(documents(spark, texts), block_bytes=8, keys=keys)
    groups = collections.defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    want = [
        (i, groups[t or ""][-1], len(groups[t or ""]), i == groups[t or ""][-1], hashlib.sha256((t or "").encode()).hexdigest())
        for i, t in enumerate(texts)
    ]
    assert rows(found, "*") == want


def test_dropping_keeps_the_columns(spark):
    docs = documents(spark, ["a", "a", None, "", "b"])
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and rows(kept, "doc_id") == [(1,), (3,), (4,)]


def test_dropping_repeated_rows(spark):
    docs = documents(spark, ["a", "b", "a"])
    twice = docs.union(docs).union(documents(spark, ["c"]).selectExpr("cast(null as long) doc_id", *docs.columns[1:]))
    for drop in (exact_dedup.drop_exact_duplicates, simhash_dedup.drop_near_duplicates):
        kept = drop(twice)
        assert kept.columns == docs.columns and sorted(r.text for r in kept.collect()) == ["a", "b", "c"]


def test_repeated_rows_count_as_copies(spark):
    docs = documents(spark, ["a", "b"])
    found = exact_dedup.exact_duplicates(docs.union(docs))
    assert [r[3] for r in rows(found, "*")].count(True) == 2


def fingerprint(text):
    words = (text or "").lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(links, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    return [root(n) for n in nodes]


def test_near_duplicates(spark):
    rng = random.Random(1)
    base = [" ".join(rng.choice("one two three four five six seven".split()) for _ in range(n)) for n in (2, 90, 300, 300)]
    texts = [None, "", *base, *[" ".join(w for i, w in enumerate(t.split()) if i != rng.randrange(300)) for t in base * 6]]
    found = simhash_dedup.near_duplicates(documents(spark, texts))
    prints = [fingerprint(t) for t in texts]
    links = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2) if (prints[i] ^ prints[j]).bit_count() <= 3]
    assert rows(found, "*") == list(zip(range(len(texts)), (f"{p:016x}" for p in prints), components(links, range(len(texts)))))


@pytest.mark.parametrize("limit", [1 << 15, 4])
def test_near_links_join_all_close_values(spark, limit):
    """A dense cluster, where small limits force finer signatures."""
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(3)]
    values = sorted({c ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) & (1 << 64) - 1 for c in centres * 40})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash_dedup.near_links(spark.createDataFrame([(v,) for v in signed], "value long"), group_limit=limit)
    got = [tuple(x % (1 << 64) for x in r) for r in links.collect()]
    want = [(a, b) for a, b in itertools.combinations(values, 2) if (a ^ b).bit_count() <= 3]
    assert all((a ^ b).bit_count() <= 3 for a, b in got)
    assert components(got, values) == components(want, values)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i * 7919 % 101, (i + 1) * 7919 % 101) for i in range(40)] + [(500, i) for i in range(501, 540)] + [(9, 9), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = collections.Counter(r["component"] for r in found)
    assert sorted(groups.values()) == [40, 41] and len({r["node"] for r in found}) == 81


def removed(texts, span):
    counts = collections.Counter(t[i : i + span] for t in texts for i in range(len(t) - span + 1))
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - span + 1):
            if counts[t[i : i + span]] > 1:
                gone[i : i + span] = True
        edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False]))))
        yield len(t), [tuple(x) for x in edges.reshape(-1, 2).tolist()], bytes(np.frombuffer(t, np.uint8)[~gone])


def test_repeated_spans(spark):
    rng = random.Random(4)
    noise = lambda n: "".join(rng.choice("abcdé fgh") for _ in range(n))
    base = [noise(rng.randint(100, 400)) for _ in range(8)]
    texts = [None, "", "x" * 200, "ab" * 90, "short"]
    for _ in range(50):
        cuts = [(rng.choice(base), rng.randrange(60), rng.randint(80, 260)) for _ in range(rng.randint(1, 4))]
        texts.append("".join(noise(rng.randint(0, 30)) + t[a : a + n] for t, a, n in cuts))
    texts += texts[7:9]
    found = repeated_spans.repeated_spans(documents(spark, texts), span=90, prime=7).orderBy("doc_id").collect()
    got = [(r["n_bytes"], [tuple(s) for s in r["spans"]], bytes(r["kept"])) for r in found]
    assert got == list(removed([(t or "").encode() for t in texts], 90))


def test_open_strings_are_matched_in_parts(spark, monkeypatch):
    """No more than a part of the strings at the edges of repeats is on disk at once."""
    rng, sizes, store = random.Random(8), [], repeated_spans.store
    shared = ["".join(rng.choice("abcdefgh") for _ in range(105)) for _ in range(99)]
    noise = lambda: "".join(rng.choice("abcdefgh") for _ in range(50))
    texts = [noise() + passage + noise() for passage in shared * 2]

    def counted(df, name):
        stored = store(df, name)
        if name == "other-repeats":
            sizes.append(stored.count())
        return stored

    monkeypatch.setattr(repeated_spans, "store", counted)
    found = repeated_spans.repeated_spans(documents(spark, texts), span=90, prime=7).orderBy("doc_id").collect()
    assert [bytes(r["kept"]).decode() for r in found] == [kept.decode() for *_, kept in removed([t.encode() for t in texts], 90)]
    assert sum(sizes) > 1000 and max(sizes) < 0.4 * sum(sizes)


def test_different_texts_after_a_shared_passage_stay(spark):
    """Two continuations, found by trying many, whose hashes agree in the upper 32 bits."""
    rng, length, shared = np.random.default_rng(7), 146, 40
    passage, seen, pair = rng.integers(97, 123, shared, np.uint8), {}, None
    starts = np.arange(7000) * length
    while pair is None:
        texts = np.hstack([np.tile(passage, (7000, 1)), rng.integers(97, 123, (7000, length - shared), np.uint8)])
        hashes = repeated_spans._hashes(texts.ravel(), repeated_spans.BASES[0], [(starts, starts + length)])[0] >> 32
        for text, upper in zip(texts, hashes.tolist()):
            if upper in seen:
                pair = [seen[upper].tobytes().decode(), text.tobytes().decode()]
            seen[upper] = text
    found = repeated_spans.repeated_spans(documents(spark, pair), span=90, prime=7)
    assert [bytes(kept).decode() for (kept,) in rows(found, "kept")] == pair


def test_repeats_do_not_depend_on_batches():
    """A key with over 65,536 rows, of which the last two are equal and come in different batches."""
    n = (1 << 16) + 2
    longer = np.arange(n)
    longer[-1] = longer[-2]
    columns = [np.full(n, 5), longer, np.arange(n), np.zeros(n, np.int32)]
    whole = pa.record_batch([pa.array(c) for c in columns], ["key", "longer", "of", "place"])
    for cuts in ([0, n], [0, n - 1, n], [0, 1, 1, n - 2, n - 1, n]):
        found = pa.Table.from_batches(repeated_spans._repeats([whole.slice(a, b - a) for a, b in zip(cuts, cuts[1:])]))
        assert found["of"].to_pylist() == list(range(n))
        assert np.flatnonzero(found["whole"].to_numpy()).tolist() == [n - 2, n - 1]
