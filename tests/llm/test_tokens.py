"""Encoding, token files and packing, against the tokenizer itself."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skyledger.llm import packing, storage, token_files
from skyledger.llm.elias_fano import EliasFano
from skyledger.llm.encoding import Encoder
from skyledger.llm.packing import Limits

from .rows import documents, empty, texts

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_those_of_the_tokenizer(name):
    dice = random.Random(3)
    values = ["  a", "a  b", "a ", "a\n\nb c\n d", "<|endoftext|> a<|endoftext|>b", "ΑΣ ΑΣ. 'S", "a\x1c b", "e \u0301x", "a\x85 b"]
    values += ["".join(dice.choice("ab ,.\n' 's éß1\t") for _ in range(30)) for _ in range(300)] + texts(5)
    tokenizer, encoder = Tokenizer.from_file(tokenizer_path(name)), Encoder(tokenizer_path(name))
    for part in (values[:100], values[50:], [], [None]):
        ids, bounds = encoder(pa.array(part, pa.string()))
        found = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        assert found == [tokenizer.encode(v or "", add_special_tokens=False).ids for v in part]


def test_elias_fano_returns_every_number():
    dice = np.random.default_rng(0)
    for count, top in ((0, 1), (1, 0), (1, 1 << 62), (5000, 10), (5000, 1 << 40), (700, 700)):
        numbers = np.sort(dice.integers(0, top + 1, count, np.uint64))
        data = EliasFano.of(numbers).to_bytes()
        found, end = EliasFano.from_bytes(b"head" + data, 4)
        assert end == len(data) + 4
        assert found.select(np.arange(count)).tolist() == numbers.tolist()


def test_token_files_hold_all_documents_in_order(spark):
    values = texts(6)
    for file_tokens in (1 << 20, 50):
        folder = storage.new_folder(spark, "test-tokens")
        files = token_files.write(documents(spark, values), folder, tokenizer_path(FILES[1]), 1, file_tokens).checkpoint()
        rows = sorted(token_files.read(spark, folder, files).collect(), key=lambda r: r["start"])
        storage.remove(folder)
        start = 0
        for row, (doc_id, text) in zip(rows, [(-3, values[0]), *((k - 3, v) for k, v in enumerate(values))], strict=True):
            ids = np.frombuffer(row["ids"], "<u4").tolist()
            assert (row["doc_id"], row["start"], ids) == (doc_id, start, [*plain(FILES[1], text), 1])
            start += len(ids)


def test_token_files_of_documents_without_id_and_of_none(spark):
    docs = spark.createDataFrame([("b", None), ("a", 5), (None, None)], "text string, doc_id bigint")
    for table, expected in ((docs, [None, None, 5]), (empty(spark), [])):
        folder = storage.new_folder(spark, "test-tokens")
        files = token_files.write(table, folder, tokenizer_path(FILES[0]), 1).checkpoint()
        rows = sorted(token_files.read(spark, folder, files).collect(), key=lambda r: r["start"])
        storage.remove(folder)
        assert [r["doc_id"] for r in rows] == expected


def test_every_token_is_packed_once(spark):
    values = texts(7)
    limits = Limits(tokens=64, segments=5, loss_tokens=64)
    rows = packing.pack_documents(documents(spark, values).distinct(), tokenizer_path(FILES[0]), 1, limits).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append(row)
    for k, text in enumerate(values):
        own = sorted(pieces[k - 3], key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == [*plain(FILES[0], text), 1]
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
        assert {r["doc_tokens"] for r in own} == {len(ids)}
    for some in sequences.values():
        some.sort(key=lambda r: r["offset"])
        ends = np.cumsum([0, *(r["length"] for r in some)]).tolist()
        assert [r["offset"] for r in some] == ends[:-1]
        assert ends[-1] <= 64 and len(some) <= 5
    assert packing.pack_documents(empty(spark), tokenizer_path(FILES[0]), 1).count() == 0


def test_instruction_data_keeps_all_three_limits(spark):
    dice = random.Random(8)
    examples = []
    for k in range(300):
        size = dice.choice([0, 1, 10, 30, 150])
        examples.append((k, [dice.randrange(1000) for _ in range(size)], [dice.random() < 0.4 for _ in range(size)]))
    examples += [(900, [1, 2, 3], None), (901, None, None)]
    table = spark.createDataFrame(examples, "doc_id bigint, ids array<int>, bears_loss array<boolean>").repartition(2)
    rows = packing.pack_examples(table, Limits(tokens=100, segments=4, loss_tokens=30)).collect()
    loss = {k: bears if bears is not None else [True] * len(ids or ()) for k, ids, bears in examples}
    totals = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        total = totals[r["sequence_id"]]
        total[0] += r["length"]
        total[1] += 1
        total[2] += sum(loss[r["doc_id"]][r["start"] : r["start"] + r["length"]])
    assert all(a <= 100 and b <= 4 and c <= 30 for a, b, c in totals.values())
    assert sum(r["length"] for r in rows) == sum(len(ids or ()) for _, ids, _ in examples)
    assert sum(t[0] for t in totals.values()) / len(totals) > 60  # the loss limit binds at about 75 tokens
