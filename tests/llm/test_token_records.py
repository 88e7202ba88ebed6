import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from texts import ODD, prose
from tokenizers import Tokenizer

from tidemark.llm.checksums import crc32c
from tidemark.llm.storage import documents
from tidemark.llm.token_records import deserialized, read_token_records, record_index, serialized, tokenized_documents, write_token_records
from tidemark.llm.tokens import default_tokenizer


def plain_crc32c(data: bytes) -> int:
    state = 0xFFFFFFFF
    for byte in data:
        state ^= byte
        for _ in range(8):
            state = state >> 1 ^ (0x82F63B78 if state & 1 else 0)
    return state ^ 0xFFFFFFFF


def test_checksums_match_bit_by_bit_division():
    assert plain_crc32c(b"123456789") == 0xE3069283  # the check value of this checksum
    rng = np.random.default_rng(1)
    records = [rng.integers(0, 2**32, n, dtype=np.uint32) for n in (1, 2, 3, 4, 5, 31, 32, 33, 100, 1, 3)]
    assert crc32c(records).tolist() == [plain_crc32c(r.tobytes()) for r in records]


def plain_records(path: str):
    """All records of the files under ``path``, read byte by byte as the format says."""
    for file in sorted(path.glob("*.tfrecord")):
        data = file.read_bytes()
        while data:
            size = int.from_bytes(data[:8], "little")
            for part, stored in ((data[:8], data[8:12]), (data[12 : 12 + size], data[12 + size : 16 + size])):
                crc = plain_crc32c(part)
                assert int.from_bytes(stored, "little") == ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32
            n_ids = int.from_bytes(data[12:16], "little")
            yield np.frombuffer(data[16 : 16 + 2 * n_ids], "<u2").tolist()
            data = data[16 + size :]


def encoded(tokenizer, text) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_files_hold_all_ids_in_order(corpus, tmp_path):
    rows = [r for r in ODD if len(r[1] or "") < 9000] + [(None, "no id"), (5, "word"), (6, "again")]
    write_token_records(corpus(rows).withColumns({c: F.lit(1) for c in ("part", "file", "start", "ids")}), str(tmp_path))
    tokenizer = Tokenizer.from_file(default_tokenizer())
    found = list(plain_records(tmp_path / "records"))
    assert sorted(found) == sorted(encoded(tokenizer, text) for _, text in rows)
    assert found[0] == encoded(tokenizer, "no id") and found[-1] == encoded(tokenizer, "a" * 700)


def test_shuffled_and_partial_reads(spark, corpus, tmp_path):
    texts = {i: prose(i, 5 + i % 90) for i in range(300)}
    write_token_records(corpus(list(texts.items())), str(tmp_path))
    index = record_index(spark, str(tmp_path))
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for part in (index.orderBy(F.rand(3)), index.where("doc_id % 7 in (1, 2)"), index.limit(0)):
        wanted = [r["doc_id"] for r in part.collect()]
        read = read_token_records(part, str(tmp_path)).collect()
        assert [r["doc_id"] for r in read] == wanted
        assert all(np.frombuffer(r["ids"], "<u4").tolist() == encoded(tokenizer, texts[r["doc_id"]]) for r in read)


@pytest.mark.parametrize("ids", [[], [7], [7, 65535], [1, 2, 3], [0] * 9])
def test_ids_of_both_widths_are_read_back(ids):
    for short in (True, False):
        assert deserialized(serialized(np.array(ids, "<u4"), short)).tolist() == ids


def test_damage_is_found(spark, corpus, tmp_path):
    write_token_records(corpus([(1, "one two three")]), str(tmp_path))
    (file,) = (tmp_path / "records").glob("*.tfrecord")
    data = bytearray(file.read_bytes())
    data[14] ^= 1
    file.write_bytes(data)
    with pytest.raises(PythonException, match="damaged"):
        read_token_records(record_index(spark, str(tmp_path)), str(tmp_path)).collect()


def test_no_rows(spark, corpus, tmp_path):
    write_token_records(corpus([]), str(tmp_path))
    assert read_token_records(record_index(spark, str(tmp_path)), str(tmp_path)).count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_summary_of_all_documents(spark, request, tables):
    folder = request.getfixturevalue(tables)
    tokenizer, start, wanted = Tokenizer.from_file(default_tokenizer()), 0, []
    for row in documents(spark, folder).select("doc_id", "text").orderBy("doc_id").collect():
        ids = np.array(encoded(tokenizer, row["text"]), "<u4")
        wanted.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, tokenized_documents(spark, folder).collect())) == wanted
