"""Token files, packing, mixing, quality rules, licenses, lines and page text, on texts made up here."""

import collections
import os
import itertools
import random
import zlib
from fractions import Fraction

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pedalcube.llm import fuzzy_lines, html_text, licenses, packing, quality_rules, source_mixing, token_files
from pedalcube.llm import exact_dedup, repeated_spans, simhash_dedup
from pedalcube.llm.token_text import TextEncoder, tokenizer_json
from test_dedup import components, documents, rows

ODD = [
    None, "", " ", "\n", "a b  c", "  a b", "a \n b", "a\nb c", "a\n\nb", "x\x1c y", "don't  'll we'll", "İ I ß", "é à ̈ b",
    "<|endoftext|> a", "1 2\t3", "end ", "One, two. Two.. é, 3. x., .", "\ta b", "a\r\nb", "word " * 3000, "日本語 テキスト", "a İ, b", "Été, Zoë. ÀÉß µm, ª",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    return tokenizer_json(request.param)


def ids_of(tokenizer, text):
    whole = Tokenizer.from_str(tokenizer)
    whole.encode_special_tokens = True
    return whole.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_encoding_whole_texts(tokenizer):
    encoder = TextEncoder(tokenizer, most_words=8)
    for text in ODD * 2:
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == ids_of(tokenizer, text)


@pytest.mark.parametrize("values", [[5], [1, 2, 3], [0, 0, 7, 7, 1000], list(range(0, 90000, 13)), [3, 1 << 33]])
def test_elias_fano(values):
    code = token_files.EliasFano.of(np.array(values))
    assert code.values(len(values)).tolist() == values
    assert [code.select(i) for i in range(len(values))] == values


def test_token_files_round_trip(spark, scratch_dir, tokenizer):
    token_files.write_token_files(documents(spark, ODD), f"{scratch_dir}/ids", tokenizer, block_ids=50)
    start, want = 0, []
    for i, text in enumerate(ODD):
        ids = np.array([*ids_of(tokenizer, text), 0], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert rows(token_files.token_documents(spark, f"{scratch_dir}/ids"), "*") == want


def test_packing(spark, tokenizer):
    rng = random.Random(3)
    texts = ODD + ["word " * rng.randint(0, 900) for _ in range(150)]
    pieces = packing.token_pieces(documents(spark, texts), tokenizer, capacity=256)
    placed = packing.place_pieces(pieces, capacity=256)
    found = placed.toPandas()
    ids = collections.defaultdict(bytes)
    for piece in found.sort_values(["doc_id", "start"]).itertuples():
        assert len(ids[piece.doc_id]) == 4 * piece.start and len(piece.ids) == 4 * piece.length
        ids[piece.doc_id] += piece.ids
    assert [np.frombuffer(ids[i], "<u4").tolist() for i in range(len(texts))] == [[*ids_of(tokenizer, t), 1] for t in texts]
    fill = collections.Counter()
    for piece in found.sort_values(["sequence_id", "offset"]).itertuples():
        assert piece.offset == fill[piece.sequence_id]
        fill[piece.sequence_id] += piece.length
    assert max(fill.values()) <= 256 and sum(fill.values()) > 0.95 * 256 * len(fill)
    whole = packing.packed_sequences(pieces, placed).collect()
    assert {r["sequence_id"]: len(r["ids"]) // 4 for r in whole} == dict(fill)


def test_sequences_follow_the_mix(spark, scratch_dir):
    """Sources of long and of short documents keep their shares of tokens in each part of the sequences."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    made = [(i, "word " * (2500 if i % 4 == 0 else 300), "long" if i % 4 == 0 else "short") for i in range(800)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    corpus_pipeline.mixing(spark, docs, "").write.parquet(f"{scratch_dir}/mixed")
    mixed = spark.read.parquet(f"{scratch_dir}/mixed").repartitionByRange("mix_position").sortWithinPartitions("mix_position")
    found = packing.pack_documents(mixed, tokenizer_json("word_bpe_49k.json")).toPandas()
    assert sorted(set(found.sequence_id)) == list(range(found.sequence_id.max() + 1))
    found["part"] = found.sequence_id * 4 // (found.sequence_id.max() + 1)
    shares = found[found.doc_id % 4 == 0].groupby("part").length.sum() / found.groupby("part").length.sum()
    whole = found[found.doc_id % 4 == 0].length.sum() / found.length.sum()
    assert len(shares) == 4 and (abs(shares - whole) < 0.08).all()


def test_the_whole_pipeline(spark, scratch_dir):
    """Training data hold every clean document once, and nothing of junk and copies."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    rng = random.Random(17)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(3000)]
    clean = [" ".join(rng.choices(words, k=rng.randint(250, 350))) + "." for _ in range(120)]
    texts = clean + clean[:20] + [text.upper() for text in clean[20:40]] + ["spam " * 200, None, "", "too short"]
    made = [(i, text, None if i % 3 else "x", f"s{i % 2}", i, "old") for i, text in enumerate(texts)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string, source string, n_chars int, mix_position string")
    table.write.parquet(f"{scratch_dir}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch_dir).collect()
    kept = {doc_id for row in found for doc_id in row.doc_ids}
    assert all(len(row.ids) == 4 * row.length <= 4 * 2048 for row in found)
    copies = [{i, 120 + i} for i in range(40)]  # exact ones for the first half, in capitals for the second
    assert all(len(kept & pair) <= 1 for pair in copies) and not kept & set(range(160, 164))
    assert sum(bool(kept & pair) for pair in copies) + len(kept & set(range(40, 120))) >= 0.9 * 120
    ids = np.concatenate([np.frombuffer(row.ids, "<u4") for row in found])
    expected = np.concatenate([[*ids_of(tokenizer_json("word_bpe_49k.json"), texts[i]), 1] for i in kept])
    assert sorted(ids.tolist()) == sorted(expected.tolist())
    table.limit(0).write.parquet(f"{scratch_dir}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch_dir}/none").collect() == []


def test_pages_that_never_end_a_tag():
    """Time grows with the page, not with its square; what stands before the tag is shown."""
    for tag in ("<a '", '<a "x', "<!", "<b x=\"'", "<a"):
        assert html_text.visible_text("<p>seen</p>" + tag * 300_000) == "seen"
    assert html_text.visible_text("1 < 2 and <b>3 > 2</b>") == "1 < 2 and 3 > 2"


@pytest.mark.parametrize("weights", [[5, 3, 1.5, 0.5, 0.0007], [0.1] * 10, [1 / 3, 1 / 7, 1 / 11, 0.9], [1]])
def test_schedule_stays_within_a_block_of_exact_weights(weights):
    """Also over a long run, and for a source that is due once in many thousand blocks."""
    run, total = 50_000, sum(map(Fraction, weights))
    slots = source_mixing.pfair_slots([run] * len(weights), weights)
    assert sorted(itertools.chain(*slots)) == list(range(run * len(weights)))
    order = sorted((slot, source) for source, taken in enumerate(slots) for slot in taken if slot < run)
    seen = [0] * len(weights)
    shares = [Fraction(weight) / total for weight in weights]
    exact = [(share.numerator, share.denominator) for share in shares]
    for slot, source in order:
        seen[source] += 1
        assert all(abs(seen[s] * below - (slot + 1) * above) < below for s, (above, below) in enumerate(exact))


def test_mixing_places_every_document(spark):
    docs = spark.createDataFrame([(i, "t", None if i % 7 == 0 else f"s{i % 3 // 2}") for i in range(400)], "doc_id long, text string, source string")
    found = source_mixing.mixing_order(docs, {"s0": 1, "s1": 1}, block_documents=1, bucket_rows=30).toPandas()
    assert sorted(found.doc_id) == list(range(400)) and sorted(found.position) == list(range(400))
    early = found[(found.position < 200) & found.source.notna()].source.value_counts()
    assert abs(early["s0"] - early["s1"]) <= 2
    assert sorted(r.doc_id for r in source_mixing.mix_documents(docs).collect()) == list(range(400))


def test_every_source_keeps_its_share_all_along(spark):
    """One large source, one small one, and many that do not fill a block."""
    source = lambda i: "large" if i % 3 else "small" if i % 30 == 0 else None if i % 9 == 0 else f"host{i}"
    docs = spark.createDataFrame([(i, "t", source(i)) for i in range(3000)], "doc_id long, text string, source string")
    found = source_mixing.mixing_order(docs, most_blocks=300, bucket_rows=500).toPandas().sort_values("position")
    assert found.slot.is_monotonic_increasing and found.groupby("slot").size().max() == 10
    for name, rows_of in found.fillna({"source": "none"}).groupby("source"):
        taken = np.arange(1, len(rows_of) + 1)
        assert (abs(taken - (rows_of.position + 1) * len(rows_of) / 3000) < 2 * 10).all(), name


def test_text_statistics(spark):
    texts = [None, "", " \n\t", "a b c a b c", "x\nx\n\n \ny", "# $a <b>", "é ü\x0bz", "a a a a a", "one two three " * 40 + "end"]

    def count(text):
        words, lines = (text or "").split(), [x for x in (text or "").split("\n") if x.strip()]
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)

    found = quality_rules.quality_verdicts(documents(spark, texts))
    got = rows(found, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert got == [count(t) for t in texts]
    assert all(r == (True, False) for r in rows(found, "base_failed", "kept"))


def test_outliers_go_and_clean_texts_stay(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9)))
    clean = [" ".join(word() for _ in range(rng.randint(60, 200))) for _ in range(300)]
    junk = [" ".join(word() + "$$$" for _ in range(100)) for _ in range(30)]
    kept = [k for (k,) in rows(quality_rules.quality_verdicts(documents(spark, clean + junk)), "kept")]
    assert sum(kept[:300]) >= 298 and not any(kept[300:])


def test_small_sources_are_judged_by_their_own_style(spark):
    """A clean source of 100 texts full of symbols stays; junk texts, each from a source of its own, go."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9)))
    text = lambda mark: " ".join(word() + mark * (rng.random() < 0.5) for _ in range(rng.randint(60, 200)))
    made = [("plain", text("")) for _ in range(400)] + [("tables", text("|")) for _ in range(100)] + [(f"junk{i}", text("$$$")) for i in range(10)]
    docs = spark.createDataFrame([(i, t, "en", source) for i, (source, t) in enumerate(made)], "doc_id long, text string, lang string, source string")
    kept = [k for (k,) in rows(quality_rules.quality_verdicts(docs), "kept")]
    assert sum(kept[:400]) >= 396 and sum(kept[400:500]) >= 97 and not any(kept[500:])


def test_license_notices(spark):
    filler = "some other words that say nothing here " * 9
    texts = [None, "", "x", *[filler + notice + " " + filler for notice in licenses.NOTICES.values()], "Released under the MIT license"]
    found = licenses.license_matches(documents(spark, texts))
    assert rows(found, "doc_id", "license") == [*zip(range(3, 7), licenses.NOTICES), (7, "MIT")]


def test_standard_license_texts(spark):
    """Wording as it stands in source files, with other line breaks, program names and holders."""
    gpl = (
        "# Frob is free software: you can redistribute it and/or modify\n it under the terms of the GNU {} as published by\n"
        "the Free Software Foundation, either version {} of the License, or\n (at your option) any later version.\n\n Frob is distributed in the hope"
    )
    mit = (
        "Copyright (c) 2020 A. Holder\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and "
        "associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the "
        "rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom "
        "the Software is\nfurnished to do so, subject to the following conditions:\n\nThe above copyright notice"
    )
    bsd = licenses.BSD_CONDITIONS.replace(". ", ".\n\n ")
    third = "\n3. Neither the name of Frob Inc. nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    texts = {
        mit: ["MIT"],
        gpl.format("General Public License", 3): ["GPL-3.0"],
        gpl.format("General Public License", 2): ["GPL-2.0"],
        gpl.format("Lesser General Public License", 3): ["LGPL-3.0"],
        bsd + " THIS SOFTWARE IS PROVIDED": ["BSD-2-Clause"],
        bsd + third: ["BSD-3-Clause"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.": ["MPL-2.0"],
        "The text is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
        "Photos are licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License, 2012": ["CC-BY-SA-3.0"],
        mit + " and more. " + gpl.format("General Public License", 3): ["MIT", "GPL-3.0"],
    }
    found = rows(licenses.license_matches(documents(spark, list(texts))), "doc_id", "license")
    assert sorted(found) == sorted((i, name) for i, names in enumerate(texts.values()) for name in names)


def test_similar_lines(spark):
    rng = random.Random(6)
    long = " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(200))
    texts = [f"{long} 17\nown line", f"intro\n{long.upper()}  18", None, "", "own line"]
    found = fuzzy_lines.without_similar_lines(documents(spark, texts))
    assert rows(found, "text", "n_dropped") == [(texts[0], 0), ("intro", 1), ("", 0), ("", 0), ("", 1)]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_lines_equal_comparing_all_pairs(spark):
    """Lines of 5 to 30 words, some with changed, added or lost words or letters."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 9)))
    lines = []
    for n in [5, 6, 8, 10, 10, 15, 20, 30] * 3:
        base = [word() for _ in range(n)]
        lines.append(" ".join(base))
        for _ in range(2):
            at, changed = rng.randrange(n), base[:]
            changed[at : at + rng.randint(0, 1)] = [word()] * (n == 5 or rng.randint(0, 1))
            lines.append(" ".join(changed))
        lines.append("".join(rng.choice("abcdefgh") if c != " " and rng.random() < 0.05 else c for c in lines[-3]))
    close = [
        (a, b)
        for a, b in itertools.combinations(range(len(lines)), 2)
        if abs(len(lines[a]) - len(lines[b])) <= (most := max(len(lines[a]), len(lines[b])) / 5) and edits(lines[a], lines[b]) <= most
    ]
    group = [row[0] for row in fuzzy_lines.similar_lines(documents(spark, lines)).orderBy("doc_id").select("group").collect()]
    assert len(close) > 80 and sum(group[a] == group[b] for a, b in close) >= 0.95 * len(close)
    whole = components(close, range(len(lines)))
    assert all(whole[a] == whole[b] for a, b in itertools.combinations(range(len(lines)), 2) if group[a] == group[b])


def test_many_near_equal_lines_are_not_compared_pair_by_pair(spark, monkeypatch):
    """Sixty different lines that each differ from one long line in a short word."""
    words = [f"{chr(97 + i)}" * (12 - i % 5) for i in range(20)]
    lines = [" ".join([*words[:10], chr(97 + i // 10) + chr(97 + i % 10), *words[10:]]) for i in range(60)]
    compared, store = [], fuzzy_lines.store

    def counted(df, name):
        stored = store(df, name)
        compared.append(stored.count() if name == "near-lines" else 0)
        return stored

    monkeypatch.setattr(fuzzy_lines, "store", counted)
    found = fuzzy_lines.similar_lines(documents(spark, lines)).orderBy("doc_id").collect()
    assert [r["kept"] for r in found] == [True] + [False] * 59
    assert 59 <= sum(compared) <= 120


def test_line_of_many_words(spark):
    line = "one two three four " * 50_000
    found = fuzzy_lines.similar_lines(documents(spark, [line, "other words stand in here", line])).orderBy("doc_id")
    assert [r["kept"] for r in found.collect()] == [True, True, False]


def test_visible_text():
    page = (
        "<html><head><title>t</title></head><body><h1>A  b</h1><p>x<b>y</b> z<p>second<br>line<ul><li>one<li>two<ol><li>k</ol></ul>"
        "<table><tr><th>n<th>value<tr><td>long name<td>1</table><div hidden>no</div><p style='display: none'>no</p>tail &amp; more"
    )
    assert html_text.visible_text(page) == (
        "A b\n\nxy z\n\nsecond\nline\n\n- one\n- two\n  1. k\n\nn         | value\nlong name | 1\n\ntail & more"
    )
    assert html_text.visible_text(None) == html_text.visible_text("<script>x") == ""
    assert html_text.visible_text("<div>" * 5000 + "deep" + "</div>" * 5000 + " end") == "deep\nend"


@pytest.mark.parametrize(
    "page, text",
    [
        ("<b><table><tr><td>x</b></td><td>y</td></tr><tr><td>z</td></tr></table>", "x | y\nz"),
        ("<div><table><tr><td><p>x</div><td>y</table>end</div>", "x | y\n\nend"),
        ("<table><tr><td><table><tr><td>in</table>x</td><td>y</table>", "in  x | y"),
        ("<td>x</td><td>y</td>", "x\ny"),
        ("<tr><td>x</td><td>y</td></tr>z", "x\ny\nz"),
        ("<table><tr>loose<td>x</td> text<td>y</td></tr></table>", "loose text\nx | y"),
        ("<html><head><title>t</title><meta charset=utf-8><p>x</p>y", "x\n\ny"),
        ("<head><style>s</style>\n text", "text"),
        ("<head><title>t</title></head><body>x", "x"),
    ],
)
def test_visible_text_of_untidy_pages(page, text):
    assert html_text.visible_text(page) == text


def test_empty_tables(spark, scratch_dir, tokenizer):
    none = documents(spark, [])
    token_files.write_token_files(none, f"{scratch_dir}/none", tokenizer)
    for found in (
        exact_dedup.exact_duplicates(none), simhash_dedup.near_duplicates(none), repeated_spans.repeated_spans(none),
        source_mixing.mixing_order(none), quality_rules.quality_verdicts(none), licenses.license_matches(none),
        fuzzy_lines.without_similar_lines(none), packing.pack_documents(none, tokenizer), token_files.token_documents(spark, f"{scratch_dir}/none"),
    ):
        assert found.count() == 0
