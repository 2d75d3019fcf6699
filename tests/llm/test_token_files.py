"""Token files give back exactly what was written, whole or in parts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tokenizers

from storeledger.llm.encoding import TextEncoder
from storeledger.llm.token_files import Grammar, from_bytes, read_token_files, to_bytes, write_token_files

TOKENIZER_DIR = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, start string, ids string"


@pytest.fixture(scope="module")
def reference():
    return tokenizers.Tokenizer.from_file(os.path.join(TOKENIZER_DIR, "byte_bpe_50k.json"))


def made_up_ids(seed: int) -> list[int]:
    pick = random.Random(seed)
    phrases = [pick.choices(range(50), k=pick.randint(1, 9)) for _ in range(12)]
    return [i for _ in range(pick.randint(0, 400)) for i in pick.choice(phrases) * pick.choice([1, 1, 1, 6])]


@pytest.mark.parametrize("ids", [[], [3], [3] * 1001, [3, 4] * 500, *map(made_up_ids, range(40))])
def test_grammar_gives_back_every_part(ids):
    grammar = Grammar.of(np.array(ids, np.uint32), 50)
    assert grammar.tokens().tolist() == ids
    pick = random.Random(len(ids))
    for _ in range(20 if ids else 0):
        start = pick.randrange(len(ids))
        stop = pick.randint(start + 1, len(ids))
        assert grammar.part(start, stop).tolist() == ids[start:stop]
    assert len(grammar.rules) == len(grammar.lengths)


def test_grammar_replaces_frequent_pairs():
    grammar = Grammar.of(np.array([1, 2, 3, 4] * 1000, np.uint32), 5)
    assert len(grammar.symbols) < 50 and len(grammar.rules) < 20


@pytest.mark.parametrize("values", [[], [0], [255], [256, 1], [70_000], [2**32 - 1, 0]])
def test_numbers_take_as_few_bytes_as_they_need(values):
    data = to_bytes(np.array(values, np.int64))
    assert from_bytes(data).tolist() == values
    assert len(data) == 1 + len(values) * max(1, (max(values, default=0).bit_length() + 7) // 8)


@pytest.mark.parametrize("text", [" " * 1_000_000 + "x", "\n" * 1_000_000, "a <|endoftext|>  　é 漢字 1234'll"])
def test_ids_equal_those_of_the_other_library(reference, text):
    assert TextEncoder(TOKENIZER_DIR).encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_files_hold_all_documents_in_order(spark, tmp_path, reference):
    texts = ["to be or not to be " * 40, "", None, "same", "same", "Long " * 9000, "é" * 70, "\n\n \t"]
    rows = [(pos * 7 % 8, text, "clash", None) for pos, text in enumerate(texts)] + [(3, "again", "", ""), (None, "no id", "", "")]
    path = str(tmp_path / "tokens")
    write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(3), path, TOKENIZER_DIR, end_id=2, shard_tokens=500)
    expected, start = [], 0
    for name, text in sorted(((r[0], r[1]) for r in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((name, start, np.array(ids, "<u4").tobytes()))
        start += len(ids)
    found = sorted(((r.doc_id, r.start, bytes(r.ids)) for r in read_token_files(spark, path).collect()), key=lambda r: r[1])
    assert found == expected


def test_files_without_documents(spark, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(spark.createDataFrame([], SCHEMA), path, TOKENIZER_DIR, end_id=2)
    assert read_token_files(spark, path).collect() == []
