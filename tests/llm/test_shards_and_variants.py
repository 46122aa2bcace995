"""Shards by metadata, aligned tokens and spelling variants, each against a plain version."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skyledger.llm import kd_shards, spelling, token_alignment

from .rows import documents, empty, texts


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    docs = documents(spark, texts(4, 400)[:-1]).withColumnRenamed("fingerprint", "Shard")
    for shards, block_bytes in ((5, 2000), (16, 1 << 24), (1, 1 << 24)):
        rows = kd_shards.with_shards(docs, shards, ("Shard", "words", "doc_id"), block_bytes).collect()
        assert Counter((r["doc_id"], r["text"], r["words"]) for r in rows) == \
            Counter((r["doc_id"], r["text"], r["words"]) for r in docs.collect())
        slots, sizes = defaultdict(list), Counter()
        for r in rows:
            slots[r["shard"]].append(r["slot"])
            sizes[r["shard"]] += len((r["text"] or "").encode()) + 1
        assert all(sorted(found) == list(range(len(found))) for found in slots.values())
        assert sorted(slots) == list(range(shards))
        assert max(sizes.values()) - min(sizes.values()) <= 2 * max(len((r["text"] or "").encode()) for r in rows)
    assert kd_shards.with_shards(empty(spark), 4, ("words",)).count() == 0


def test_shards_split_the_widest_column(spark):
    rows = [(k, "same text", 5, float(k)) for k in range(64)] + [(None, None, None, float("nan"))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, narrow int, wide double")
    found = {r["doc_id"]: r["shard"] for r in kd_shards.with_shards(docs, 4, ("narrow", "wide")).collect()}
    assert [found[k] for k in range(64)] == sorted(found[k] for k in range(64))
    assert sorted(Counter(found.values()).values()) == [16, 16, 16, 17]


def plain_alignment(values: list[str | None]) -> list[tuple]:
    """For each text the columns of the alignment, from whole texts and the places where tokens of both end."""
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    found, counts = [], Counter()
    for text in values:
        spans, groups = ([], []), []
        if text and "▁" not in text:
            at = 0
            for k in a.encode(f" {text}", add_special_tokens=False).ids:
                size = len(a.id_to_token(k))
                spans[0].append((k, at, at := at + size))
            at = 0
            for k in b.encode(text):
                size = 1 if b.is_byte(k) else len(b.id_to_piece(k).replace("▁", " ").encode())
                spans[1].append((k, at, at := at + size))
            shared = sorted({end for _, _, end in spans[0]} & {end for _, _, end in spans[1]})
            names = [[[] for _ in shared] for _ in spans]
            for side in (0, 1):
                group = 0
                for k, _, end in spans[side]:
                    names[side][group].append(str(k))
                    group += end == shared[group]
            groups = [f"{','.join(x)}|{','.join(y)}" for x, y in zip(*names, strict=True)]
        links, first = [], 0
        for k, start, end in spans[0]:
            while spans[1][first][2] <= start:
                first += 1
            for m, begin, _ in spans[1][first:]:
                if begin >= end:
                    break
                links.append((k, m))
        counts.update(links)
        found.append((len(spans[0]), len(spans[1]), groups, links))
    best = defaultdict(int)
    for (_, m), n in counts.items():
        best[m] = max(best[m], n)
    return [(n_a, n_b, len(groups), len(links), sum(counts[link] == best[link[1]] for link in links),
             sum(counts[link] for link in links), ";".join(groups)) for n_a, n_b, groups, links in found]


def test_tokens_are_aligned_as_in_whole_texts(spark):
    odd = ["<|endoftext|> and <s> </s> <unk>", "a  b   c \n\n d\t e ", " starts", "ends ", "low_line ▁ here", "naïve 😀👩‍👩‍👧 ﬁ x　y",
           "日本語 のテキスト", "don't we'll  I'm", "x" * 5000, " " * 60_000 + "x", "\x00\x1c \x85 z", "12345 6789,000.00"]
    docs = documents(spark, values := [*texts(5, 30), *odd])
    plain = plain_alignment([*values, values[0]])
    expected = sorted((k - 3 if k < len(values) else -3, *row) for k, row in enumerate(plain))
    assert sum(row[1] > 0 for row in expected) > 40
    folder = os.environ["TOKENIZER_DIR"]
    for sent in (1 << 20, 40, 0):
        found = token_alignment.alignment(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", sent)
        assert sorted(map(tuple, found.collect())) == expected
    assert token_alignment.alignment(empty(spark), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").count() == 0


def near(a: str, b: str) -> bool:
    """Whether one character is inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_variants_lead_to_the_most_frequent_near_word(spark):
    dice = random.Random(8)
    counts = {"".join(dice.choice("abé") for _ in range(dice.randint(6, 8))): 5 ** dice.randint(1, 5) for _ in range(150)}
    counts |= {"kitten": 5, "kittens": 25, "kitchens": 900, "mittens": 125, "smittens": 625, "x" * 3000: 5, "x" * 3001: 50}
    expected, forms = set(), {}
    for word, n in counts.items():
        others = sorted((-m, other) for other, m in counts.items() if other != word and near(word, other))
        if others and -others[0][0] >= 5 * n:
            forms[word] = others[0][1]
        expected.add((word, forms.get(word), n, len(others), counts.get(forms.get(word))))
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    for block_words in (10_000, 20):
        found = spelling.variants(words, block_words=block_words).collect()
        assert {(r["word"], r["form"], r["n"], r["n_near"], r["form_n"]) for r in found} == expected
        assert len(found) == len(expected)
        for r in found:
            root = r["word"]
            while root in forms:
                root = forms[root]
            assert r["root"] == root
    assert {r["word"]: r["root"] for r in found}["kitten"] == "smittens"
    assert spelling.variants(words.limit(0)).count() == 0


def test_words_are_runs_of_letters(spark):
    docs = documents(spark, ["Straße, STRASSE; été×2 a-b", None, "", "Straße"])
    found = {r["word"]: r["n"] for r in spelling.frequent(spelling.runs(docs), 6, 1).collect()}
    assert found == {"straße": 3, "strasse": 2}
    assert spelling.runs(empty(spark)).count() == 0


def test_spaces_at_the_ends_of_texts_are_tokens_of_their_own(spark):
    dice = random.Random(11)
    values = ["a  b ", "   ab ", "abb   ", " ", "a\n", "\na b", *("".join(dice.choice("ab  ") for _ in range(dice.randint(1, 14))) for _ in range(300))]
    expected = sorted((k - 3 if k < len(values) else -3, *row) for k, row in enumerate(plain_alignment([*values, values[0]])))
    folder = os.environ["TOKENIZER_DIR"]
    found = token_alignment.alignment(documents(spark, values), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    assert sorted(map(tuple, found.collect())) == expected
