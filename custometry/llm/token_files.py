"""Read and write a tokenized corpus as seekable zstd files, sorted by ascending `doc_id`.

Documents are tokenized and compressed map-side, so the single shuffle moves only compressed frames.
Each task attempt writes to a unique file name, and the manifest, which Spark commits, lists only the
files from successful attempts. Readers therefore never open partial output from a lost executor.
"""

import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.functions.numeric import integer_divide
from custometry.llm.batches import CHUNK_BYTES, iter_chunk_slices, lengths_to_offsets
from custometry.llm.corpus import text_or_empty, configure_arrow_batch_size
from custometry.llm.encoding import Encoder, load_tokenizer, get_token_byte_lengths
from custometry.llm.seekable import Frame, TokenFile, compress, write_file
from custometry.operators.ordering import add_running_totals
from custometry.sources.storage import qualify_path, list_names

SHARD_TEXT_BYTES = 32 * 2**20
_DOCUMENT_OVERHEAD = 64
_MANIFEST_SCHEMA = (
    "shard int, first_id bigint, file string, n_documents bigint, n_tokens bigint"
)

FrameReader = Callable[[TokenFile, list[int], int], Iterator[pa.RecordBatch]]


def _resolve_filesystem(url: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URL to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(quote(url.replace("s3a://", "s3://", 1), safe=":/@"))


def _compute_shard_bounds(docs: DataFrame, shard_bytes: int) -> pa.Array:
    """Return the first `doc_id` of each shard, one per output file, sorted with nulls last.

    A new shard starts whenever the cumulative text size crosses a multiple of `shard_bytes`, so a
    heavily skewed id can start several shards.
    """
    size = F.sum(F.octet_length("text") + _DOCUMENT_OVERHEAD).alias("bytes")
    sizes = docs.groupBy("doc_id").agg(size, F.count("*").alias("rows"))
    totals = add_running_totals(sizes, [], [F.asc_nulls_last("doc_id")], ["bytes"])
    ceil_offset = shard_bytes - 1
    start_shard, end_shard = (
        integer_divide(F.col("bytes_before") + doc_bytes + ceil_offset, shard_bytes)
        for doc_bytes in (0, F.col("bytes"))
    )
    first_ids = F.array_repeat(
        "doc_id", F.least(end_shard - start_shard, "rows").cast("int")
    )
    return totals.select(F.explode(first_ids)).toArrow()[0].combine_chunks().sort()


def _assign_shards(
    doc_ids: pa.Array, salts: np.ndarray, bounds: pa.Array
) -> np.ndarray:
    """Range-partition ids into shards, using the salt to choose among shards that start with the same id."""
    non_null_bounds = bounds.drop_null().to_numpy()
    ids = doc_ids.fill_null(0).to_numpy()
    start = np.where(
        doc_ids.is_valid(),
        np.searchsorted(non_null_bounds, ids, "left"),
        len(non_null_bounds),
    )
    end = np.where(
        doc_ids.is_valid(), np.searchsorted(non_null_bounds, ids, "right"), len(bounds)
    )
    return (end - 1 - salts % np.maximum(end - start, 1)).astype(np.int32)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    end_id: int,
    shard_bytes: int = SHARD_TEXT_BYTES,
    compression_level: int = 3,
) -> None:
    """Write each document's token ids, followed by `end_id`, to a new `folder`, one file per `shard_bytes` of text.

    Token ids are stored in two bytes if the vocabulary fits, otherwise four. A null or empty text is
    written as just `end_id`. No rows are dropped: rows with the same `doc_id` are contiguous, and rows
    with a null `doc_id` come last. If either group is too large for one file, it is split across
    several, each written by its own task. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    tokenizer = load_tokenizer(tokenizer_path)
    if "manifest" in list_names(spark, folder):
        raise FileExistsError(f"{folder} already holds token files.")
    configure_arrow_batch_size(spark)
    dtype = np.dtype(
        "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
    )
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    token_lengths = get_token_byte_lengths(tokenizer)
    url = qualify_path(spark, folder)
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    bounds = _compute_shard_bounds(texts, shard_bytes)

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(broadcast_tokenizer.value, token_lengths)
        end_id_bytes = np.array(end_id, dtype).tobytes()
        for batch in batches:
            for chunk in (
                batch[chunk_slice] for chunk_slice in iter_chunk_slices(batch["text"])
            ):
                encoded = encoder.encode(chunk["text"])
                tokens_per_doc = np.split(
                    encoded.values.to_numpy().astype(dtype),
                    encoded.offsets.to_numpy()[1:-1],
                )
                compressed = compress(
                    (
                        token_ids.tobytes() + end_id_bytes
                        for token_ids in tokens_per_doc
                    ),
                    compression_level,
                )
                frame_columns = dict(
                    zip(Frame._fields, map(pa.array, zip(*compressed)))
                )
                salts = (
                    frame_columns["checksum"].to_numpy()
                    + TaskContext.get().partitionId()
                )
                key_columns = {
                    "shard": _assign_shards(chunk["doc_id"], salts, bounds),
                    "doc_id": chunk["doc_id"],
                }
                yield pa.record_batch(key_columns | frame_columns)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            filename = f"shard-{shard:07d}-{uuid.uuid4().hex[:12]}.zst"
            filesystem, path = _resolve_filesystem(url)
            filesystem.create_dir(path)
            with filesystem.open_output_stream(
                f"{path}/{filename}", compression=None, buffer_size=CHUNK_BYTES
            ) as sink:
                counts = write_file(
                    sink,
                    ((doc_id, Frame(*frame)) for _, doc_id, *frame in shard_rows),
                    dtype.itemsize,
                )
            manifest_entry = [
                pa.array([shard], pa.int32()),
                bounds.take([shard]),
                [filename],
                *([count] for count in counts),
            ]
            yield pa.record_batch(
                manifest_entry, ["shard", "first_id", "file", "n_documents", "n_tokens"]
            )

    (
        texts.mapInArrow(
            encode_frames,
            "shard int, doc_id bigint, data binary, size bigint, checksum bigint",
        )
        .repartitionById(max(1, len(bounds)), "shard")
        .sortWithinPartitions(F.asc_nulls_last("doc_id"), "checksum", "data")
        .mapInArrow(write_shards, _MANIFEST_SCHEMA)
        .hint("rebalance", "shard")
        .write.parquet(f"{folder}/manifest")
    )


def _read_document_batches(
    file: TokenFile, frames: list[int], tokens_before: int
) -> Iterator[pa.RecordBatch]:
    """Read the given frames, which must be in ascending order, as record batches of bounded size."""
    for _, frame_group in groupby(
        frames, lambda frame: file.starts[frame] * 4 // CHUNK_BYTES
    ):
        frame_indices = list(frame_group)
        token_ids = [file.tokens(frame) for frame in frame_indices]
        token_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, token_ids))),
            np.concatenate(token_ids).astype(np.int32),
        )
        doc_ids = pa.array(map(file.doc_id, frame_indices), pa.int64())
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": file.starts[frame_indices] + tokens_before,
                "ids": token_lists,
            }
        )


def _read_checksum_batches(
    file: TokenFile, frames: list[int], tokens_before: int
) -> Iterator[pa.RecordBatch]:
    lengths, checksums = zip(
        *(
            (len(token_ids), zlib.crc32(token_ids.astype("<u4")))
            for token_ids in map(file.tokens, frames)
        )
    )
    position_columns = {
        "doc_id": pa.array(map(file.doc_id, frames), pa.int64()),
        "start": file.starts[frames] + tokens_before,
    }
    yield pa.record_batch(
        {
            **position_columns,
            "n_tokens": pa.array(lengths),
            "ids_crc32": pa.array(checksums),
        }
    )


def _filter_requested_shards(shards: DataFrame, requested: DataFrame) -> DataFrame:
    """Keep the shards whose range contains a requested `doc_id`, listing those ids in `wanted`."""
    bounds = np.sort(
        shards.select("first_id").dropna().toArrow()["first_id"].to_numpy()
    )

    @F.arrow_udf("bigint")
    def find_shard_first_id(doc_ids: pa.Array) -> pa.Array:
        indices = np.searchsorted(bounds, doc_ids, "right") - 1
        return pa.array(bounds).take(pa.array(indices, mask=indices < 0))

    doc_ids = requested.select(F.col("doc_id").cast("bigint")).dropna()
    ids_by_range = (
        doc_ids.withColumn("first_id", find_shard_first_id("doc_id"))
        .dropna()
        .groupBy("first_id")
    )
    return ids_by_range.agg(F.sort_array(F.collect_set("doc_id")).alias("wanted")).join(
        shards, "first_id"
    )


def _scan_token_files(
    spark: SparkSession,
    folder: str,
    requested: DataFrame | None,
    reader: FrameReader,
    schema: str,
) -> DataFrame:
    """Apply `reader` to the requested frames, or to all frames if `requested` is None, with one task per file."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    url = qualify_path(spark, folder)
    shards = add_running_totals(manifest, [], ["shard"], ["n_tokens"])
    n_tasks = max(1, shards.count())
    if requested is not None:
        shards = _filter_requested_shards(shards, requested)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _resolve_filesystem(url)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with filesystem.open_input_file(f"{path}/{shard['file']}") as source:
                file = TokenFile(source)
                frame_ranges = (
                    map(file.frames_of, shard["wanted"])
                    if "wanted" in shard
                    else [range(len(file))]
                )
                yield from reader(
                    file,
                    [frame for frame_range in frame_ranges for frame in frame_range],
                    shard["n_tokens_before"],
                )

    return shards.repartitionById(n_tasks, "shard").mapInArrow(read_shards, schema)


def read_token_files(
    spark: SparkSession, folder: str, requested: DataFrame | None = None
) -> DataFrame:
    """Read each document's `doc_id`, token `ids` and `start`, its token offset in the corpus.

    If `requested`, a DataFrame of `doc_id`, is given, only those documents' frames are read and
    decompressed, and ids missing from the files are skipped. Raises if a frame fails its checksum.
    """
    return _scan_token_files(
        spark,
        folder,
        requested,
        _read_document_batches,
        "doc_id bigint, start bigint, ids array<int>",
    )


def verify_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decompress and verify every document, returning its `start`, `n_tokens` and the CRC-32 of its 32-bit token ids."""
    return _scan_token_files(
        spark,
        folder,
        None,
        _read_checksum_batches,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )
