"""Models over reviews, businesses and members, trained and applied with Spark ML.

Hold-out rows are chosen by a stable rule on the row's id (the sum of its UTF-8
bytes), so the same rows are held out on every run and at any partitioning.
Feature building is built-in Spark expressions; training is distributed by
Spark ML's estimators.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import (CountVectorizer, StandardScaler, StopWordsRemover,
                                VectorAssembler, Word2Vec)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions.text import trim_spaces, utf8_byte_sum, word_tokens
from venuelens.functions.time import valid_date
from venuelens.schemas import ATTRIBUTE_FIELDS, COMPLIMENT_FIELDS
from venuelens.session import checkpoint_frame


def held_out(id_col: str, modulus: int) -> F.Column:
    """Rows whose id's UTF-8 bytes sum to a multiple of ``modulus``."""
    return (utf8_byte_sum(id_col) % modulus) == 0


def _review_words(text: str) -> F.Column:
    """Distinct lower-cased words (letters, digits, apostrophes) of a text."""
    words = F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}']+")
    return F.array_distinct(F.filter(words, lambda w: w != F.lit("")))


def _best_monotone_classes(hist: list[list[int]]) -> list[int]:
    """Class index per bin, non-decreasing over bins, maximising correct counts.

    ``hist[b][k]`` counts training reviews of class k in score bin b.
    """
    n_bins, n_cls = len(hist), len(hist[0])
    best = [hist[0][k] for k in range(n_cls)]
    back = []
    for b in range(1, n_bins):
        prefix, arg, row, choice = -1, 0, [], []
        for k in range(n_cls):
            if best[k] > prefix:
                prefix, arg = best[k], k
            row.append(prefix + hist[b][k])
            choice.append(arg)
        best = row
        back.append(choice)
    k = max(range(n_cls), key=lambda i: best[i])
    classes = [k]
    for choice in reversed(back):
        k = choice[k]
        classes.append(k)
    return classes[::-1]


def review_star_classifier(reviews: DataFrame, smoothing: float = 5.0,
                           bins: int = 100) -> DataFrame:
    """Predicted star rating (1-5) of every held-out review, from its text.

    Each word gets a weight, its smoothed mean rating in the training reviews minus
    the overall mean; a review's score is the sum of its words' weights.  Score
    cut-points between the five ratings are then chosen to maximise training
    accuracy over a histogram of ``bins`` score quantiles.  Word weights are one
    aggregation per word, scores one join and one aggregation per review; only the
    bins-by-5 histogram reaches the driver.
    """
    rows = reviews.where(F.col("stars").isNotNull() & F.col("text").isNotNull()).select(
        "review_id", "stars", F.round("stars").cast("int").alias("label"),
        held_out("review_id", 5).alias("is_test"), _review_words("text").alias("words"))
    rows = checkpoint_frame(rows)
    train = rows.where(~F.col("is_test"))
    mean = train.agg(F.avg("stars")).first()[0]
    weights = train.select(F.explode("words").alias("word"), "stars").groupBy("word").agg(
        ((F.sum("stars") + smoothing * mean) / (F.count("*") + smoothing) - mean).alias("weight"))

    def scored(df: DataFrame) -> DataFrame:
        per_word = df.select("review_id", F.explode("words").alias("word")).join(weights, "word")
        sums = per_word.groupBy("review_id").agg(F.sum("weight").alias("score"))
        return df.select("review_id", "stars", "label").join(sums, "review_id", "left").select(
            "review_id", "stars", "label", F.coalesce("score", F.lit(0.0)).alias("score"))

    train_scores = checkpoint_frame(scored(train))
    edges = train_scores.agg(F.percentile_approx(
        "score", [i / bins for i in range(1, bins)], 10000)).first()[0]
    edge_array = F.array(*[F.lit(float(e)) for e in edges])
    bin_of = F.size(F.filter(edge_array, lambda e: e < F.col("score")))
    counts = train_scores.groupBy(bin_of.alias("bin"), "label").count().collect()
    hist = [[0] * 5 for _ in range(bins)]
    for row in counts:
        if 1 <= row["label"] <= 5:
            hist[row["bin"]][row["label"] - 1] += row["count"]
    classes = _best_monotone_classes(hist)
    class_of_bin = F.array(*[F.lit(c + 1) for c in classes])
    predicted = F.element_at(class_of_bin, bin_of + 1)
    return scored(rows.where(F.col("is_test"))).select(
        "review_id", "stars", predicted.cast("int").alias("predicted_stars"))


def business_features(business_rows: DataFrame, businesses: DataFrame,
                      reviews: DataFrame) -> DataFrame:
    """Listing and review-history features per current business (is_open excluded)."""
    dated = reviews.select("business_id", "stars", valid_date("date").alias("day"))
    horizon = dated.agg(F.max("day")).first()[0]
    history = dated.groupBy("business_id").agg(
        F.count("*").alias("n_reviews"), F.avg("stars").alias("mean_review_stars"),
        F.stddev_pop("stars").alias("sd_review_stars"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.sum(F.when(F.col("day") >= F.date_sub(F.lit(horizon), 365), 1).otherwise(0))
        .alias("reviews_last_year"))
    listing = businesses.select(
        trim_spaces("business_id").alias("business_id"),
        sum(F.when(F.col("attributes").getField(a).isNotNull(), 1).otherwise(0)
            for a in ATTRIBUTE_FIELDS).alias("n_attributes"),
        F.size(F.split(F.coalesce("categories", F.lit("")), ",")).alias("n_categories"),
        F.when(F.col("hours").isNull(), 0).otherwise(1).alias("has_hours"),
    ).groupBy("business_id").agg(F.max("n_attributes").alias("n_attributes"),
                                 F.max("n_categories").alias("n_categories"),
                                 F.max("has_hours").alias("has_hours"))
    joined = business_rows.join(history, "business_id", "left").join(listing, "business_id", "left")
    last_gap = F.datediff(F.lit(horizon), F.col("last_day"))
    span = F.datediff(F.col("last_day"), F.col("first_day"))
    return joined.select(
        "business_id", "is_open",
        F.coalesce("stars", F.lit(0.0)).alias("f_stars"),
        F.log1p(F.coalesce("review_count", F.lit(0))).alias("f_listed"),
        F.log1p(F.coalesce("n_reviews", F.lit(0))).alias("f_reviews"),
        F.coalesce("mean_review_stars", F.lit(0.0)).alias("f_mean"),
        F.coalesce("sd_review_stars", F.lit(0.0)).alias("f_sd"),
        F.coalesce(last_gap, F.lit(10000)).cast("double").alias("f_days_since_last"),
        F.coalesce(span, F.lit(0)).cast("double").alias("f_span"),
        F.coalesce("reviews_last_year", F.lit(0)).cast("double").alias("f_recent"),
        F.coalesce("n_attributes", F.lit(0)).cast("double").alias("f_attributes"),
        F.coalesce("n_categories", F.lit(0)).cast("double").alias("f_categories"),
        F.coalesce("has_hours", F.lit(0)).cast("double").alias("f_hours"))


def closure_classifier(business_rows: DataFrame, businesses: DataFrame,
                       reviews: DataFrame,
                       features: tuple[str, ...] = ("f_stars", "f_listed")) -> DataFrame:
    """Probability that each current business is closed.

    A regularised logistic regression on standardised features, trained on the
    businesses that are not held out.  The default features are the listed rating
    and listed review count; ``business_features`` offers more (review history,
    attribute and category counts) for deliveries where they carry signal.
    """
    feats = business_features(business_rows.where(F.col("is_open").isNotNull()), businesses,
                              reviews)
    data = feats.select("business_id", "is_open", *features,
                        (F.col("is_open") == 0).cast("double").alias("label"),
                        held_out("business_id", 4).alias("is_test"))
    stages = [VectorAssembler(inputCols=list(features), outputCol="raw"),
              StandardScaler(inputCol="raw", outputCol="features", withMean=True),
              LogisticRegression(regParam=0.1, maxIter=100)]
    fitted = Pipeline(stages=stages).fit(data.where(~F.col("is_test")))
    return fitted.transform(data).select(
        "business_id", "is_open", vector_to_array("probability")[1].alias("p_closed"))


def member_profiles(members: DataFrame) -> DataFrame:
    """One vector of ln(1+x) compliment and vote counts per distinct member."""
    counters = COMPLIMENT_FIELDS + ["useful", "funny", "cool", "fans"]
    per_member = members.select(trim_spaces("user_id").alias("user_id"), *counters).groupBy(
        "user_id").agg(*[F.first(c, ignorenulls=True).alias(c) for c in counters])
    return per_member.select("user_id", F.array(*[F.log1p(F.coalesce(F.col(c), F.lit(0)))
                                                  for c in counters]).alias("x"))


def member_clusters(members: DataFrame, k: int = 8, runs: int = 10) -> DataFrame:
    """k-means clusters of member profiles, best of ``runs`` seeded runs.

    Each run iterates until no centre moves by more than rounding, so the kept model is a
    fixed point: every member sits with its nearest centre and every centre is its members'
    mean.  Sums of many members differ in their last digits with the order of the tasks, so
    waiting for centres that stay exactly equal may never end.
    The feature vectors are checkpointed once and shared by all runs, which are
    submitted concurrently.
    """
    profiles = member_profiles(members).select(
        "user_id", F.col("x").cast("array<double>").alias("x"))
    vectors = checkpoint_frame(
        profiles.select("user_id", "x", array_to_vector("x").alias("features")))
    def fit(seed: int):
        model = KMeans(k=k, seed=seed, maxIter=300, tol=1e-10, initMode="k-means||").fit(vectors)
        if model.summary.numIter >= 300:
            raise RuntimeError("cluster centres still move after 300 rounds")
        return model.summary.trainingCost, seed, model

    with ThreadPoolExecutor(max_workers=min(runs, 4)) as pool:
        fitted = list(pool.map(fit, range(runs)))
    model = min(fitted, key=lambda t: (t[0], t[1]))[2]
    centres = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in model.clusterCenters()])
    centre = F.element_at(centres, F.col("prediction") + 1)
    dist2 = F.aggregate(F.zip_with("x", centre, lambda a, b: (a - b) * (a - b)),
                        F.lit(0.0), lambda acc, v: acc + v)
    return model.transform(vectors).select(
        "user_id", F.col("prediction").cast("int").alias("cluster"), dist2.alias("distance2"))


def review_topics(reviews: DataFrame, k: int = 10, vocab_size: int = 5000, min_df: int = 5,
                  words_per_topic: int = 10, max_iter: int = 20) -> DataFrame:
    """Topic mixture of every review from an LDA model, with the word list of the
    review's main topic.

    Words are lower-cased tokens without stop words; the vocabulary keeps the
    ``vocab_size`` most frequent words found in at least ``min_df`` reviews.  The
    online optimizer samples mini-batches, so each iteration is one distributed
    pass and the driver holds only the k-by-vocabulary topic matrix.  Passes read
    checkpointed word counts, so texts are split only for the vocabulary and the counts;
    these lie in several even parts a core, as the passes cost far more than the reading.
    """
    rows = reviews.where(F.col("text").isNotNull()).select(
        "review_id", word_tokens("text").alias("tokens"))
    stop = StopWordsRemover(inputCol="tokens", outputCol="words")
    counter = CountVectorizer(inputCol="words", outputCol="features", vocabSize=vocab_size,
                              minDF=min_df)
    counting = Pipeline(stages=[stop, counter]).fit(rows)
    vocab = counting.stages[1].vocabulary
    parts = 4 * reviews.sparkSession.sparkContext.defaultParallelism
    counts = checkpoint_frame(counting.transform(rows).select("review_id", "features").repartition(parts, "review_id"))
    lda = LDA(k=k, maxIter=max_iter, optimizer="online", seed=11,
              topicDistributionCol="mixture").fit(counts)
    topics = lda.describeTopics(words_per_topic).collect()
    words = F.array(*[F.array(*[F.lit(vocab[i]) for i in t["termIndices"]])
                      for t in sorted(topics, key=lambda t: t["topic"])])
    mixture = vector_to_array("mixture")
    top = F.array_position(mixture, F.array_max(mixture)).cast("int")
    return lda.transform(counts).select(
        "review_id", mixture.alias("topic_mixture"), (top - 1).alias("top_topic"),
        F.element_at(words, top).alias("top_topic_words"))


def review_word_vectors(reviews: DataFrame, size: int = 50, min_count: int = 5,
                        window: int = 5) -> DataFrame:
    """Word2Vec vectors of review words, one row per word with its vector.

    Training is spread over the session's default parallelism (one model part per
    partition, averaged after each pass) instead of a single task.
    """
    rows = reviews.where(F.col("text").isNotNull()).select(word_tokens("text").alias("words"))
    partitions = max(1, reviews.sparkSession.sparkContext.defaultParallelism)
    model = Word2Vec(vectorSize=size, minCount=min_count, windowSize=window, seed=5,
                     inputCol="words", outputCol="v", maxIter=1,
                     numPartitions=partitions).fit(rows)
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))
