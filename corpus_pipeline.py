"""From raw documents to token ids: filter by language, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but
the last return a subset of the input rows with every column unchanged, including extra columns of
any name. Nulls in columns other than ``doc_id``, ``text`` and ``lang`` do not affect the result,
long texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.byte_bpe import encode_documents
from tillwise.llm.decontamination import drop_contaminated
from tillwise.llm.exact_dedup import drop_exact_duplicates
from tillwise.llm.frames import set_default_arrow_batch_size, read_corpus_table
from tillwise.llm.jaccard_join import drop_near_duplicates
from tillwise.llm.language_id import filter_by_language, train_language_profiles
from tillwise.llm.queries import byte_bpe_vocabulary
from tillwise.session import build_session
from tillwise.storage import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that match a language profile trained on the corpus's ``lang`` labels.

    Texts that are null or contain no letters are dropped. Unlabeled documents are classified like
    any other. If no profile can be trained, every text containing a letter is kept.
    """
    set_default_arrow_batch_size(spark)
    profiles = train_language_profiles(docs)
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return filter_by_language(docs, profiles)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, then the lowest id.

    Null text is treated as empty. Fully identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each connected component of near-duplicate documents.

    Near-duplicates have a Jaccard similarity of at least 0.8 over five-word shingles. Rows with no
    words or a null id are kept, and rows that share an id are kept or dropped together.
    """
    set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item.

    Items shorter than ten words must match in full. Null and empty texts are kept, and duplicate
    rows are kept or dropped together.
    """
    set_default_arrow_batch_size(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the decoded text's SHA-256 for each row.

    Null and empty texts produce no tokens. Duplicate rows are each encoded.
    """
    set_default_arrow_batch_size(spark)
    return encode_documents(docs, byte_bpe_vocabulary(), decode=True).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


PIPELINE_STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as shared Parquet."""
    *filters, (_, encode) = PIPELINE_STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in filters:
        docs = materialize(stage(spark, docs, sf_dir))
    return encode(spark, docs, sf_dir)


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    args = parser.parse_args(argv)
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
