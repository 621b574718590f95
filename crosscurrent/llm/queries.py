"""Queries that run each operator with its production parameters on a data folder of ``NAME.parquet`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscurrent.llm import language_model, mixing, packing, quality, secret_scan
from crosscurrent.llm.crf import LinearChainCRF
from crosscurrent.llm.embedding_dedup import near_duplicate_vectors
from crosscurrent.llm.html_text import extract_text
from crosscurrent.llm.minhash import near_duplicates
from crosscurrent.llm.neighbours import nearest_neighbours
from crosscurrent.llm.subwords import JsonTokenizer, RankTokenizer, vocabulary_path
from crosscurrent.llm.url_filter import apply_url_rules, create_rule_table
from crosscurrent.llm.word_frequency import count_words, frequency_scores
from crosscurrent.sources.inputs import table_path
from crosscurrent.sources.scratch import stage, workspace

# Verdict, host and path of each URL rule.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data folder."""
    return spark.read.parquet(table_path(folder, table_name))


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def train_quality_model(docs: DataFrame, folder: str) -> LinearChainCRF:
    """Train the quality classifier on the folder's labels, holding out a quarter of them."""
    return quality.train(
        docs, read(docs.sparkSession, folder, "labels").filter(_assign_fold(4) != 2)
    )


def standard_mixture(sizes: DataFrame) -> mixing.Mixture:
    """Plan a mixture of 1.5 times the corpus size, with round-robin weights 3, 1, 2 and at most two epochs per source."""
    return mixing.plan_mixture(
        sizes, mixing.cyclic_weights([3, 1, 2]), budget_share=1.5, max_epochs=2
    )


def training_tokenizer() -> JsonTokenizer:
    """Return the tokenizer used for sequence packing."""
    return JsonTokenizer(
        vocabulary_path("word_bpe_49k.json"), end_id=1, word_by_word=True
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out from training."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return quality.score(docs, train_quality_model(docs, folder)).select(
        "doc_id",
        (_assign_fold(4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
        F.size(F.filter("line_scores", lambda line_score: line_score < 0.5)).alias(
            "n_bad_lines"
        ),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the visible text of each page, preserving its layout."""
    return extract_text(read(spark, folder, "pages")).select("page_id", "url", "text")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's plaintext secret counts and span digest, plus all spans, including encoded secrets."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return secret_scan.find_secrets(
        read(spark, folder, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.RULES
        ],
        F.sha2(format_spans(filter_by_kind(*secret_scan.RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the 2,048-token sequences, with a checksum of its token ids."""
    pieces = packing.split_into_pieces(
        read(spark, folder, "documents"), training_tokenizer()
    )
    checksums = pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "shard",
    )
    return packing.pack_pieces(checksums)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count in the standard mixture, with its source's size and target."""
    sizes = stage(mixing.compute_document_sizes(read(spark, folder, "documents")))
    n_sampled = (F.col("copies") * F.col("size")).alias("taken")
    return (
        standard_mixture(sizes)
        .assign(sizes)
        .select("doc_id", "size", "source_size", "target", n_sampled, "copies")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is divisible by 100."""
    embeddings = read(spark, folder, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter(F.col("vec_id") % 100 == 0))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow or block each page. Pages that match no rule are allowed."""
    return apply_url_rules(
        read(spark, folder, "pages"), create_rule_table(spark, URL_RULES)
    )


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate links and group at a cosine similarity of at least 0.9."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"), threshold=0.9)


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's log10 probability under the word frequency and attention models.

    A tenth of the documents is held out from training both models.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = _assign_fold(10) == 0
    tokenizer = RankTokenizer(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    with workspace(spark) as materialise:
        encoded = materialise(language_model.encode(docs, tokenizer))
        word_counts = materialise(count_words(encoded.filter(~held_out), tokenizer))
        baseline_scores = frequency_scores(
            encoded, tokenizer, word_counts
        ).withColumnRenamed("score", "base_score")
        model = language_model.train(encoded.filter(~held_out), tokenizer)
        model_scores = stage(language_model.score(encoded, tokenizer, model))
    columns = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    ]
    return baseline_scores.join(model_scores, "doc_id").select(
        "doc_id", held_out.alias("held_out"), *columns
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicates(read(spark, folder, "documents"), width=4, threshold=0.8)
