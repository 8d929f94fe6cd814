"""Byte-level BPE encoding and decoding of full documents, without a shuffle.

All rows are preserved, including duplicates. A null text or token list is treated as empty. Special
token strings in the text are encoded as their ids. Output columns replace those of the same name.
"""

from pyspark.sql import DataFrame

from viewtrail.llm.batches import make_scalar_udf
from viewtrail.llm.columns import pack_row, text_or_empty, unpack_row
from viewtrail.llm.transducer import StreamDecoder, StreamEncoder
from viewtrail.llm.vocabulary import Vocabulary


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column."""
    encode_udf = make_scalar_udf(StreamEncoder(vocabulary).encode, "array<int>")
    return docs.withColumn("token_ids", encode_udf(text_or_empty()))


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Unknown and null ids are skipped."""
    decoder = StreamDecoder(vocabulary)
    decode_udf = make_scalar_udf(lambda ids: decoder.decode(ids or []), "string")
    return df.withColumn("decoded", decode_udf(df["token_ids"]))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add both ``token_ids`` and their ``decoded`` text in a single UDF pass."""
    encoder = StreamEncoder(vocabulary)
    decoder = StreamDecoder(vocabulary)

    def encode_and_decode(text: str) -> tuple[list[int], str]:
        ids = encoder.encode(text)
        return ids, decoder.decode(ids)

    round_trip_udf = make_scalar_udf(
        encode_and_decode, "struct<token_ids: array<int>, decoded: string>"
    )
    result_df = pack_row(docs).withColumn(
        "trip", round_trip_udf(text_or_empty("row.text"))
    )
    return unpack_row(
        result_df, token_ids=result_df.trip.token_ids, decoded=result_df.trip.decoded
    )
