"""Token files against the tokenizer itself: ids, places and checksums."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm.sequence_files import SequenceFile, WordEncoder, read_documents, write_sequences

SCHEMA = "doc_id long, text string, file string, at int, start string"


@pytest.fixture(scope="module")
def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_encode_as_whole_texts_do(word_file):
    plain, fast, rng = Tokenizer.from_file(word_file), WordEncoder(word_file), random.Random(1)
    parts = [*" \n\t\r\xa0\x1c\x1f\x85\x00Abe\u0301\u03a3\u03c3\u00e9.'1\u00bd\u4e2d", "\u0130", "'S", "'ll", "<|endoftext|>", "</w>", "lumotavi"]
    for text in ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(3000)]:
        assert np.frombuffer(fast.encode(text), fast.dtype).tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_documents_come_back_from_their_files(spark, word_file, tmp_path):
    rng = random.Random(2)
    texts = [None, "", " \n", "lumo " * 9000, "é" * 5000, *[" ".join(rng.choices(["lumo", "Tavi", "don't"], k=rng.randrange(60))) for _ in range(60)]]
    rows = [(i * 3, text, "clash", 1, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows[::-1], SCHEMA)
    index = write_sequences(spark, docs, word_file, str(tmp_path), length=32, file_tokens=700)
    got = sorted(tuple(r) for r in read_documents(index, str(tmp_path)).collect())

    plain, expected, ids = Tokenizer.from_file(word_file), [], []
    for doc_id, text, *_ in rows:
        own = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, len(ids), len(own), zlib.crc32(np.array(own, "<u4").tobytes())))
        ids += own
    assert got == expected

    stored = []
    for name in sorted(os.listdir(tmp_path)):
        file = SequenceFile(str(tmp_path / name))
        for number in range(len(file)):
            sequence, mask = file.sequence(number)
            assert len(sequence) == len(mask) == 32 and not sequence.to_numpy(zero_copy_only=True).flags.owndata
            assert mask.false_count == 0 or number == len(file) - 1
            stored += sequence.filter(mask).to_pylist()
    assert stored == ids


def test_repeated_and_missing_ids_and_empty_tables(spark, word_file, tmp_path):
    rows = [(None, "b", "", 0, ""), (7, "a a", "", 0, ""), (7, "a a", "", 0, "")]
    index = write_sequences(spark, spark.createDataFrame(rows, SCHEMA), word_file, str(tmp_path / "a"))
    got = [(r.doc_id, r.start, r.n_tokens) for r in read_documents(index, str(tmp_path / "a")).orderBy("start").collect()]
    assert got == [(None, 0, 2), (7, 2, 3), (7, 5, 3)]
    index = write_sequences(spark, spark.createDataFrame([], SCHEMA), word_file, str(tmp_path / "b"))
    assert read_documents(index, str(tmp_path / "b")).count() == 0
