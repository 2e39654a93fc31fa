"""Hotel-review reports over ``hotel_reviews``.

Hotel names are compared exactly: ``Hotel Corvana``, ``hotel corvana`` and
``Hotel Corvana `` are three hotels.  Scores are given in tenths, so means
are summed exactly as decimals with one fractional digit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.numeric import exact_mean
from tabulon.functions.ordering import ascending, descending
from tabulon.sources.tables import load

# Hotel of the single-hotel reports, compared exactly.
HOTEL = "Hotel Corvana"

# Highest score still counted as a low score (included).
LOW_SCORE = 5.0

# Review scores are multiples of 0.1.
SCORE_DECIMALS = 1


def _histogram(reviews: DataFrame) -> DataFrame:
    return (reviews.groupBy("hotel_name", "reviewer_score")
            .agg(F.count("reviewer_score").alias("n_reviews")))


def hotel_score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per score for Hotel Corvana; a NULL score forms one row with count 0."""
    reviews = load(spark, root, "hotel_reviews").where(F.col("hotel_name") == HOTEL)
    return _histogram(reviews)


HOTEL_SCORE_HISTOGRAM_SQL = """
SELECT hotel_name, reviewer_score, count(reviewer_score) AS n_reviews
FROM hotel_reviews WHERE hotel_name = 'Hotel Corvana'
GROUP BY hotel_name, reviewer_score
"""


def hotel_score_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per score for every exact hotel name."""
    return _histogram(load(spark, root, "hotel_reviews"))


HOTEL_SCORE_HISTOGRAMS_SQL = """
SELECT hotel_name, reviewer_score, count(reviewer_score) AS n_reviews
FROM hotel_reviews GROUP BY hotel_name, reviewer_score
"""


def low_scored_reviews_for_hotel(spark: SparkSession, root: str) -> DataFrame:
    """Date and negative text of Hotel Corvana reviews scoring 5.0 or less."""
    reviews = load(spark, root, "hotel_reviews")
    chosen = reviews.where((F.col("hotel_name") == HOTEL) & (F.col("reviewer_score") <= LOW_SCORE))
    return chosen.select("review_date", "negative_review")


LOW_SCORED_REVIEWS_FOR_HOTEL_SQL = """
SELECT review_date, negative_review FROM hotel_reviews
WHERE hotel_name = 'Hotel Corvana' AND reviewer_score <= 5.0
"""


def hotel_avg_score(spark: SparkSession, root: str) -> DataFrame:
    """Mean review score and review rows per exact hotel name, best first (NULL first)."""
    reviews = load(spark, root, "hotel_reviews")
    score = exact_mean("reviewer_score", reviews.schema["reviewer_score"].dataType, SCORE_DECIMALS)
    out = reviews.groupBy("hotel_name").agg(score.alias("avg_score"),
                                            F.count(F.lit(1)).alias("n_reviews"))
    return out.orderBy(descending("avg_score"), ascending("hotel_name"))


HOTEL_AVG_SCORE_SQL = """
SELECT hotel_name,
       sum(reviewer_score::DECIMAL(28, 1))::DOUBLE / count(reviewer_score)::DOUBLE AS avg_score,
       count(*) AS n_reviews
FROM hotel_reviews GROUP BY hotel_name
ORDER BY avg_score DESC NULLS FIRST, hotel_name
"""


def reviews_per_nationality(spark: SparkSession, root: str) -> DataFrame:
    """Reviews and exact mean score per reviewer nationality, padding spaces trimmed; most reviews first."""
    reviews = load(spark, root, "hotel_reviews")
    score = exact_mean("reviewer_score", reviews.schema["reviewer_score"].dataType, SCORE_DECIMALS)
    out = (reviews.groupBy(F.trim("reviewer_nationality").alias("nationality"))
           .agg(F.count(F.lit(1)).alias("n_reviews"), score.alias("avg_score")))
    return out.orderBy(descending("n_reviews"), ascending("nationality"))


REVIEWS_PER_NATIONALITY_SQL = """
SELECT trim(reviewer_nationality) AS nationality, count(*) AS n_reviews,
       sum(reviewer_score::DECIMAL(28, 1))::DOUBLE / count(reviewer_score)::DOUBLE AS avg_score
FROM hotel_reviews GROUP BY 1
ORDER BY n_reviews DESC, nationality NULLS LAST
"""


def hotel_complaint_words(spark: SparkSession, root: str) -> DataFrame:
    """Words of each hotel's negative reviews, and how much commoner they are there than in those of all hotels.

    ``share`` is the part of the hotel's reviews with a complaint that contain
    the word, ``lift`` that share relative to the one over all hotels.  Words
    are runs of Unicode letters in lower case, each counted once per review.
    """
    words = F.array_distinct(F.transform(F.regexp_extract_all("negative_review", F.lit(r"(\p{L}+)")), F.lower))
    reviews = (load(spark, root, "hotel_reviews").where("negative_review != 'No Negative'")
               .select("hotel_name", words.alias("words")).where(F.size("words") > 0))
    # The empty word stands for the review itself, so one pass counts words and reviews.
    counts = (reviews.select("hotel_name", F.explode(F.array_append("words", F.lit(""))).alias("word"))
              .groupBy("hotel_name", "word").agg(F.count(F.lit(1)).alias("review_count")))
    hotels = counts.where("word = ''").select(F.col("hotel_name").alias("hotel"),
                                              F.col("review_count").alias("reviews"))
    everywhere = counts.groupBy("word").agg(F.sum("review_count").alias("everywhere"))
    total = everywhere.where("word = ''").select("everywhere").scalar()
    share = F.col("review_count").cast("double") / F.col("reviews")
    return (counts.where("word != ''").join(hotels, F.col("hotel_name").eqNullSafe(F.col("hotel")))
            .join(everywhere, "word")
            .select("hotel_name", "word", "review_count", share.alias("share"),
                    (share / (F.col("everywhere").cast("double") / total)).alias("lift")))


HOTEL_COMPLAINT_WORDS_SQL = r"""
WITH reviews AS (
  SELECT hotel_name, list_distinct(list_transform(regexp_extract_all(negative_review, '\p{L}+'),
                                                  lambda word: lower(word))) AS words
  FROM hotel_reviews WHERE negative_review <> 'No Negative' AND regexp_matches(negative_review, '\p{L}')
), hotels AS (SELECT hotel_name, count(*) AS reviews FROM reviews GROUP BY hotel_name),
found AS (SELECT hotel_name, unnest(words) AS word FROM reviews),
everywhere AS (SELECT word, count(*) AS everywhere FROM found GROUP BY word),
counts AS (SELECT hotel_name, word, count(*) AS review_count FROM found GROUP BY ALL)
SELECT c.hotel_name, word, review_count, review_count::DOUBLE / reviews AS share,
       review_count::DOUBLE / reviews / (everywhere::DOUBLE / (SELECT count(*) FROM reviews)) AS lift
FROM counts c JOIN hotels h ON c.hotel_name IS NOT DISTINCT FROM h.hotel_name JOIN everywhere USING (word)
"""
