import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from custometry.execution import create_local_df
from custometry.llm.corpus import read_corpus, resolve_vocabulary_path
from custometry.llm.encoding import Encoder, load_tokenizer, get_token_byte_lengths
from custometry.llm.queries import TOKENIZER, token_file_index, token_round_trip
from custometry.llm.seekable import CorruptFileError, TokenFile, compress, write_file
from custometry.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    normalize_rows,
    prose,
)

FRAGMENTS = [
    *" \n\t\x1c\x85\xa0 '.,7aé日😀",
    "  ",
    "\n\n",
    ".\n",
    "'s",
    " the",
    "<|endoftext|>",
]
CONTENTS = [np.arange(n, dtype="<u4").tobytes() for n in (3, 1, 500)]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(resolve_vocabulary_path(TOKENIZER))


@pytest.fixture(scope="module")
def lengths(tokenizer):
    return get_token_byte_lengths(tokenizer)


def reference_token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def make_small_token_file() -> bytes:
    sink = io.BytesIO()
    assert write_file(sink, zip([4, 9, None], compress(CONTENTS, 3)), 4) == (3, 504)
    return sink.getvalue()


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, lengths, texts):
    encoder = Encoder(tokenizer, lengths)
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    assert encoder.encode(pa.array(["x", *texts])[1:]).to_pylist() == expected
    assert encoder.encode(pa.array(texts[::-1])).to_pylist() == expected[::-1]


def test_other_tokenizers_fall_back_to_full_text_encoding(lengths):
    other_tokenizer = load_tokenizer(resolve_vocabulary_path("word_bpe_49k.json"))
    assert lengths is not None and get_token_byte_lengths(other_tokenizer) is None
    assert Encoder(other_tokenizer, None).encode(pa.array(["", "A b"])).to_pylist() == [
        [],
        reference_token_ids(other_tokenizer, "A b"),
    ]


def test_token_file_is_valid_zstd_and_seekable_by_document():
    reader = zstandard.ZstdDecompressor().stream_reader(
        make_small_token_file(), read_across_frames=True
    )
    assert reader.read() == b"".join(CONTENTS)
    file = TokenFile(io.BytesIO(make_small_token_file()))
    assert (list(file.frames_of(9)), list(file.frames_of(5)), file.starts.tolist()) == (
        [1],
        [],
        [0, 3, 4, 504],
    )
    assert (file.doc_id(2), file.tokens(2).tolist()) == (None, list(range(500)))


@pytest.mark.parametrize("place", [0, 12, 200, -75, -45, -41, -37, -8, -1])
def test_detects_corrupted_byte(place):
    # Simulate corruption by flipping one bit.
    corrupted = bytearray(make_small_token_file())
    corrupted[place] ^= 0x10
    with pytest.raises(CorruptFileError):
        file = TokenFile(io.BytesIO(corrupted))
        list(map(file.tokens, range(len(file))))


def test_sample_corpus_index_matches_reference_tokenizer(spark, tiny, tokenizer):
    docs = read_corpus(spark, tiny).orderBy("doc_id").collect()
    token_ids = [
        np.array([*reference_token_ids(tokenizer, doc.text), 2], "<u4") for doc in docs
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = zip(
        (doc.doc_id for doc in docs),
        offsets,
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert normalize_rows(token_file_index(spark, tiny).collect()) == normalize_rows(
        expected
    )


def test_writes_all_edge_case_rows_in_doc_id_order_across_shards(
    strained, odd_docs, tokenizer, tmp_path
):
    out_dir = tmp_path / "with space"
    write_token_files(
        odd_docs,
        str(out_dir),
        resolve_vocabulary_path(TOKENIZER),
        end_id=70_000,
        shard_bytes=1_000,
    )
    rows = read_token_files(strained, str(out_dir)).orderBy("start").collect()
    expected = [
        (doc_id, [*reference_token_ids(tokenizer, text), 70_000])
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert normalize_rows((row.doc_id, row.ids) for row in rows) == normalize_rows(
        expected
    )
    assert [row.doc_id for row in rows] == sorted(
        r[0] for r in EDGE_CASE_ROWS if r[0] is not None
    ) + [None] * 3
    assert [row.start for row in rows] == list(
        accumulate((len(row.ids) for row in rows[:-1]), initial=0)
    )
    assert len(list(out_dir.glob("*.zst"))) > 3


def test_skewed_doc_id_is_split_across_shards_and_read_back_in_full(spark, tmp_path):
    rows = (
        [(7, prose(7))] * 120
        + [(None, prose(i)) for i in range(120)]
        + [(i, prose(i)) for i in range(10, 130)]
    )
    docs_df = create_local_df(spark, rows, "doc_id bigint, text string").repartition(8)
    out_dir = str(tmp_path)
    write_token_files(
        docs_df,
        out_dir,
        resolve_vocabulary_path(TOKENIZER),
        end_id=2,
        shard_bytes=15_000,
    )
    assert (
        max(
            shard.n_documents
            for shard in spark.read.parquet(f"{out_dir}/manifest").collect()
        )
        <= 70
    )
    written_ids = [
        row.doc_id
        for row in read_token_files(spark, out_dir).orderBy("start").collect()
    ]
    assert written_ids == [7] * 120 + list(range(10, 130)) + [None] * 120
    requested_df = read_token_files(
        spark, out_dir, create_local_df(spark, [(7,), (10,)], "doc_id bigint")
    )
    assert sorted(row.doc_id for row in requested_df.collect()) == [7] * 120 + [10]


def test_reads_only_requested_documents_from_shards_in_manifest(
    spark, tokenizer, tmp_path
):
    docs_df = documents(spark, map(prose, range(40)))
    out_dir = str(tmp_path)
    write_token_files(
        docs_df,
        out_dir,
        resolve_vocabulary_path(TOKENIZER),
        end_id=2,
        shard_bytes=8_000,
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            docs_df, out_dir, resolve_vocabulary_path(TOKENIZER), end_id=2
        )
    # Simulate a corrupt first document and a partial shard left by a failed task.
    first_shard = min(tmp_path.glob("*.zst"))
    first_shard.write_bytes(b"\0" * 40 + first_shard.read_bytes()[40:])
    (tmp_path / "shard-0000001-lost.zst").write_bytes(b"half a frame")
    requested_df = create_local_df(
        spark, [(1,), (1,), (39,), (40,), (-3,), (None,)], "doc_id bigint"
    )
    actual = collect_by_doc_id(read_token_files(spark, out_dir, requested_df))
    assert {i: row.ids for i, row in actual.items()} == {
        i: [*reference_token_ids(tokenizer, prose(i)), 2] for i in (1, 39)
    }
    with pytest.raises(PythonException, match="Frame 0"):
        read_token_files(spark, out_dir).collect()


def test_empty_corpus_returns_no_rows(no_docs):
    assert token_round_trip(no_docs).collect() == []
