"""BPE encoding and decoding of DataFrames, matching the output of the ``tokenizers`` library.

Rows are processed independently with no shuffle, so duplicates are preserved and empty input gives
empty output. No special tokens are added or skipped, and no truncation or padding is applied.
``tokenizer_path`` is the path to a tokenizer JSON file on the driver.
"""

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import slice_by_weight
from skyledger.llm.bpe_codec import codec_for
from skyledger.llm.tasks import ship_package_to_executors, make_text_udf

_TOKENS_PER_SLICE = 2_000_000


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids``, the encoding of the full ``text``. A null or empty text has no tokens."""
    tokenizer_json = _load_tokenizer_json(tokenizer_path)

    def encode_batch(texts: pa.Array) -> pa.Array:
        return codec_for(tokenizer_json).encode(texts)

    encode_udf = make_text_udf(docs.sparkSession, encode_batch, "array<int>")
    return docs.withColumn("token_ids", encode_udf("text"))


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text decoded from ``token_ids``. Null and unknown ids are skipped."""
    tokenizer_json = _load_tokenizer_json(tokenizer_path)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = batch.value_lengths().fill_null(0).to_numpy()
            for row_slice in slice_by_weight(lengths, _TOKENS_PER_SLICE):
                yield codec_for(tokenizer_json).decode(batch[row_slice])

    ship_package_to_executors(encoded.sparkSession)
    return encoded.withColumn(
        "decoded", F.arrow_udf(decode_batches, "string")("token_ids")
    )


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass to show the text a model will see."""
    tokenizer_json = _load_tokenizer_json(tokenizer_path)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        codec = codec_for(tokenizer_json)
        token_ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [token_ids, codec.decode(token_ids)], ["ids", "text"]
        )

    result = make_text_udf(
        docs.sparkSession, round_trip_batch, "ids array<int>, text string"
    )("text")
    return docs.withColumns({"token_ids": result.ids, "decoded": result.text})


def _load_tokenizer_json(tokenizer_path: str) -> str:
    """Read the tokenizer JSON to ship in task closures, failing fast if it is unsupported."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    codec_for(tokenizer_json)
    return tokenizer_json
