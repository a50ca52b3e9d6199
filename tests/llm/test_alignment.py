"""Tokenizer alignment against a walk through both token lists, on texts made up here."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pedalcube.llm.token_alignment import TextAligner, align_tokenizers, coalesced_groups, overlapping
from pedalcube.llm.token_text import tokenizer_json, tokenizer_model

ODD = [
    None, "", " ", "\n", "a b  c", "  a", "one two three", "one two three", "a▁b", "<0x41> <s>", "<|endoftext|>",
    "it's naïve — 日本語", "\ttab\r\nend ", "1234567 12,5", "x\x00y", "aaaaaaaaaaaaaaaaaaaaaaa " * 40, "unusually long words " * 2000,
]


@pytest.fixture(scope="module")
def files():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    return tokenizer_json("byte_bpe_50k.json"), tokenizer_model("piece_bpe_32k.model")


def walked(text, files, aligner):
    """Token counts, groups and links by going through both lists side by side."""
    whole = Tokenizer.from_str(files[0])
    whole.encode_special_tokens = True
    a, b = whole.encode(" " + (text or ""), add_special_tokens=False).ids, aligner.pieces.encode(text or "")
    spelled = [b"".join(side.entries[i] for i in ids) for side, ids in ((aligner.a, a), (aligner.b, b))]
    if not text or spelled != [(" " + text).encode()] * 2:
        return 0, 0, 0, [], ""
    groups, links, i, j, end_a, end_b = [([], [])], [], -1, -1, 0, 0
    while end_a < len(spelled[0]) or end_b < len(spelled[0]):
        both, more_a, more_b = end_a == end_b, end_a <= end_b, end_b <= end_a
        if both and i >= 0:
            groups.append(([], []))
        if more_a:
            i += 1
            end_a += len(aligner.a.entries[a[i]])
            groups[-1][0].append(str(a[i]))
        if more_b:
            j += 1
            end_b += len(aligner.b.entries[b[j]])
            groups[-1][1].append(str(b[j]))
        links.append((a[i], b[j]))
    written = ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups)
    return len(a), len(b), len(groups), links, hashlib.sha256(written.encode()).hexdigest()


@pytest.mark.parametrize("slices", [{}, {"slice_chars": 1, "chunk_links": 1}])
def test_alignment_equals_a_walk_through_both_lists(spark, files, slices):
    aligner = TextAligner(*files)
    found = [walked(text, files, aligner) for text in ODD]
    counts = Counter(pair for *_, links, _ in found for pair in set(links))
    highest = defaultdict(int)
    for (a, _), count in counts.items():
        highest[a] = max(highest[a], count)
    want = [
        (i, n_a, n_b, n_groups, len(links), sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links), digest)
        for i, (n_a, n_b, n_groups, links, digest) in enumerate(found)
    ]
    documents = spark.createDataFrame([(i, text, "x") for i, text in enumerate(ODD)], "doc_id long, text string, pairs string")
    assert sorted(map(tuple, align_tokenizers(documents, *files, **slices).collect())) == want


def test_alignment_of_an_empty_table(spark, files):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []


def test_intervals_with_gaps():
    a, b = np.array([[0, 5], [5, 9], [12, 14]]).T, np.array([[1, 2], [3, 6], [9, 12], [13, 20]]).T
    pairs = {(i, j) for i in range(3) for j in range(4) if a[0][i] < b[1][j] and b[0][j] < a[1][i]}
    assert set(zip(*map(list, overlapping(*a, *b)))) == pairs
    side = np.repeat([0, 1], [3, 4])
    assert coalesced_groups(np.append(a[0], b[0]), np.append(a[1], b[1]), side).tolist() == [0, 0, 2, 0, 0, 1, 2]
