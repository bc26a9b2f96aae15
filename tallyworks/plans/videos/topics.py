"""Topic modeling on video text, with performance metrics per topic.

Topics are clusters of TF-IDF vectors, fitted on all videos and the full filtered vocabulary. Raw views mostly reflect
channel size, so each topic is scored by its videos' lift over the other videos in the same channel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.text import lower_words, full_match, without_possessive
from tallyworks.operators.clustering import (
    assign_clusters,
    fit_clusters,
    build_term_vector,
)
from tallyworks.operators.groups import repartition_for_compute
from tallyworks.operators.ordering import top_k_per_group
from tallyworks.operators.skew import GROUP_SIZE_COLUMN, group_size_agg, skew_aware_join
from tallyworks.plans.videos.channels import CHANNEL_KEY
from tallyworks.workspace import checkpoint, checkpoint_with_count

NUM_TOPICS = 20
_MIN_DOC_FREQUENCY = 3
_MAX_DOC_FREQUENCY_RATIO = 0.5
_WORDS_PER_LABEL = 10
_URL_PATTERN = r"https?://\S+"


def _compute_tfidf(
    term_counts: DataFrame, num_docs: int, stop_words: DataFrame
) -> DataFrame:
    """Compute a TF-IDF ``weight`` per video and word, excluding rare, overly common and uninformative words."""
    doc_freq = F.col(GROUP_SIZE_COLUMN)
    word_stats = term_counts.groupBy("word").agg(group_size_agg())
    candidates = word_stats.filter(
        doc_freq.between(_MIN_DOC_FREQUENCY, num_docs * _MAX_DOC_FREQUENCY_RATIO)
    )
    lower_stop_words = stop_words.select(F.lower("word").alias("word"))
    vocab = candidates.filter(~full_match("word", "[0-9]+|.")).join(
        lower_stop_words, "word", "left_anti"
    )
    with_idf = skew_aware_join(
        term_counts,
        vocab.withColumn("rarity", F.log(num_docs / doc_freq)),
        ["word"],
        salt_by="video_id",
    )
    return with_idf.select(
        "video_id", "word", ((1 + F.log("count")) * F.col("rarity")).alias("weight")
    )


def _build_topic_labels(assigned_words: DataFrame) -> DataFrame:
    """Label each topic with its top words, scored by frequency within the topic and exclusivity to it."""
    doc_freq = F.col("count").cast("double")
    topic_word_counts = assigned_words.groupBy("word", "topic_no").count()
    scored = topic_word_counts.withColumn(
        "relevance",
        doc_freq * doc_freq / F.sum("count").over(Window.partitionBy("word")),
    )
    top_words = top_k_per_group(
        scored, ["topic_no"], [F.desc("relevance"), "word"], _WORDS_PER_LABEL
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("rank_no", "word")))["word"]
    return top_words.groupBy("topic_no").agg(
        F.array_join(sorted_words, " ").alias("topic_words")
    )


def assign_topics(
    videos: DataFrame, stop_words: DataFrame, topics: int = NUM_TOPICS, seed: int = 0
) -> DataFrame:
    """Return each video with its channel, view count and assigned ``topic_no`` and ``topic_words``.

    ``videos`` must include ``description`` and ``tags``. The topic is null if the video has no in-vocabulary words.
    The result is deterministic for a given input and seed, regardless of row order or partitioning.
    """
    base_columns = ["video_id", *CHANNEL_KEY, "view_count"]
    text = F.regexp_replace(
        F.concat_ws(" ", "title", "description", "tags"), _URL_PATTERN, " "
    )
    documents, num_docs = checkpoint_with_count(
        repartition_for_compute(videos, "video_id").select(
            *base_columns, text.alias("text")
        )
    )
    words = documents.select("video_id", F.explode(lower_words("text")).alias("word"))
    term_counts = checkpoint(
        words.groupBy("video_id", without_possessive("word").alias("word")).count()
    )
    tfidf = _compute_tfidf(term_counts, num_docs, stop_words)
    vectors = checkpoint(
        tfidf.groupBy("video_id").agg(build_term_vector("word", F.col("weight")))
    )
    assignments = checkpoint(
        assign_clusters(
            vectors,
            "video_id",
            fit_clusters(vectors, "video_id", topics, seed),
            "topic_no",
        )
    )
    # The labels have one row per topic, so they are safe to broadcast.
    labelled = assignments.join(
        F.broadcast(
            checkpoint(_build_topic_labels(tfidf.join(assignments, "video_id")))
        ),
        "topic_no",
    )
    return documents.join(labelled, "video_id", "left").select(
        *base_columns, "topic_no", "topic_words"
    )


def topic_performance(assignments: DataFrame) -> DataFrame:
    """Aggregate the output of ``assign_topics`` into one ranked row of view metrics per topic.

    ``typical_views`` is a geometric mean. ``views_lift`` is the factor by which the topic's videos outperform the
    other videos in their channels, with a 95% confidence interval of ``lift_low`` to ``lift_high``. Topics are
    ranked by ``lift_low`` descending, so that a few outliers don't drive a recommendation.
    """
    with_log_views = assignments.withColumn("log_views", F.log1p("view_count"))
    channel_stats = with_log_views.groupBy(*CHANNEL_KEY).agg(
        F.sum("log_views").alias("total"),
        F.count("log_views").alias("n"),
        group_size_agg(),
    )
    log_lift = F.col("log_views") - F.try_divide(
        F.col("total") - F.col("log_views"), F.col("n") - 1
    )
    margin = 1.96 * F.try_divide(F.stddev_samp(log_lift), F.sqrt(F.count(log_lift)))
    performance = (
        skew_aware_join(
            with_log_views.dropna(subset=["topic_no"]), channel_stats, CHANNEL_KEY
        )
        .groupBy("topic_no", "topic_words")
        .agg(
            F.count("*").alias("video_count"),
            F.expm1(F.avg("log_views")).alias("typical_views"),
            F.exp(F.avg(log_lift)).alias("views_lift"),
            F.exp(F.avg(log_lift) - margin).alias("lift_low"),
            F.exp(F.avg(log_lift) + margin).alias("lift_high"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per topic.
    return performance.withColumn(
        "rank_no", F.rank().over(Window.orderBy(F.desc("lift_low"))).cast("bigint")
    )
