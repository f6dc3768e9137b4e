"""Embedding evaluation jobs over the stored paper vectors."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.operators import ann as ANN
from paperlake.operators import clustering as KM
from paperlake.operators import evaluate as E
from paperlake.operators import judged as JU
from paperlake.operators import tfidf as TF
from paperlake.operators import topic_map as TM
from paperlake.functions.text import clean_text
from paperlake.operators.search import questions_with_text
from paperlake.plans.curation import curated_latest, raw_papers
from paperlake.session import checkpointed, scratch_path
from paperlake.sources.reports import write_report
from paperlake.tables import read_table


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used for inputs that several stages scan (block counting, then scoring),
    so they are computed once and survive the loss of an executor.
    """
    return checkpointed(df)


def latest_paper_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Current vector per paper and field, with the number of versions."""
    return E.latest_vectors(read_table(spark, root, "paper_vectors"))


def _field(spark: SparkSession, root: str, field: str) -> DataFrame:
    return E.field_vectors(latest_paper_vectors(spark, root), field)


def abstract_vectors(spark: SparkSession, root: str) -> DataFrame:
    return materialize(spark, _field(spark, root, "abstract"))


def nearest_neighbours(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every paper, its k most similar other papers by abstract vector."""
    return E.nearest_neighbours(abstract_vectors(spark, root), k)


def relevant_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each paper's own abstract when its title vector queries all abstracts."""
    abstracts = abstract_vectors(spark, root)
    titles = materialize(spark, _field(spark, root, "title").join(abstracts.select("id"), "id", "left_semi"))
    return E.relevant_ranks(titles, abstracts)


def retrieval_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MRR, recall at 1 and 10 and nDCG at 10 of title-to-own-abstract retrieval."""
    return E.retrieval_metrics(relevant_ranks(spark, root))


def primary_categories(spark: SparkSession, root: str) -> DataFrame:
    """First own target category per paper, else 'other'."""
    return E.primary_categories(raw_papers(spark, root))


def neighbour_category_overlap(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Mean share of the k nearest papers sharing a category."""
    abstracts = abstract_vectors(spark, root)
    neighbours = E.nearest_neighbours(abstracts, k)
    return E.neighbour_category_overlap(neighbours, abstracts, E.paper_categories(raw_papers(spark, root)), k)


def spot_check_neighbours(spark: SparkSession, root: str, probes: int = 5, k: int = 3,
                          seed: int = 42) -> DataFrame:
    """Three nearest papers, with titles, for five sampled papers."""
    titles = E.paper_categories(raw_papers(spark, root)).select("id", "title")
    return E.spot_check(abstract_vectors(spark, root), titles, probes, k, seed)


def sample_papers(spark: SparkSession, root: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """A repeatable sample of min(n, rows) distinct curated papers."""
    papers = curated_latest(spark, root).select("id", "title", "abstract")
    return E.hash_sample(papers, n, seed)


def _labelled_abstracts(spark: SparkSession, root: str) -> DataFrame:
    abstracts = abstract_vectors(spark, root)
    labels = E.primary_categories(raw_papers(spark, root))
    return abstracts.join(labels, "id", "left").withColumn("primary", F.coalesce("primary", F.lit("other")))


def kmeans_clusters(spark: SparkSession, root: str, restarts: int = 10, seed: int = 42) -> DataFrame:
    """k-means clusters of abstract vectors, k = number of distinct primary-category labels."""
    labelled = materialize(spark, _labelled_abstracts(spark, root))
    k = labelled.select("primary").distinct().count()
    clusters = KM.kmeans(labelled.select("id", "embedding"), k, restarts, seed)
    return clusters.join(labelled.select("id", "primary"), "id").select("id", "cluster", "primary")


def cluster_scores(spark: SparkSession, root: str) -> DataFrame:
    """V-measure and NMI between k-means clusters and primary-category labels."""
    return KM.agreement(materialize(spark, kmeans_clusters(spark, root)))


def _tfidf(spark: SparkSession, papers: DataFrame, max_features: int = 50000, stop_words=()):
    papers = materialize(spark, papers.select("id", "title", "abstract"))
    counts = materialize(spark, TF.term_counts(papers))
    vocab = materialize(spark, TF.fit_vocabulary(counts, papers.count(), max_features, stop_words))
    return papers, vocab, TF.tfidf_weights(counts, vocab)


def tfidf_vectors(spark: SparkSession, root: str, max_features: int = 50000, stop_words=()) -> DataFrame:
    """TF-IDF weights fitted on curated abstracts, for abstracts and titles."""
    _, _, weights = _tfidf(spark, curated_latest(spark, root), max_features, stop_words)
    return weights.select("id", "field", "term", "weight")


def _own_keyword_ranks(papers: DataFrame, weights: DataFrame) -> DataFrame:
    """Rank of each paper's own abstract when its title is searched for by keywords."""
    field = lambda name, *columns: weights.filter(F.col("field") == name).select(*columns, "term_no", "weight")
    targets = papers.select(F.col("id").alias("query_id"), "id")
    return TF.keyword_ranks(field("title", F.col("id").alias("query_id")), field("abstract", "id"), papers, targets)


def tfidf_ranks(spark: SparkSession, papers: DataFrame, max_features: int = 50000):
    """(ranks, vocabulary size) of title-to-own-abstract retrieval with TF-IDF."""
    papers, vocab, weights = _tfidf(spark, papers, max_features)
    return _own_keyword_ranks(papers, materialize(spark, weights)), vocab.count()


def tfidf_retrieval_scores(spark: SparkSession, root: str, max_features: int = 50000) -> DataFrame:
    """Title-to-own-abstract retrieval quality of the TF-IDF baseline."""
    ranks, terms = tfidf_ranks(spark, curated_latest(spark, root), max_features)
    metrics = E.retrieval_metrics(ranks)
    return metrics.select("queries", F.lit(terms).cast("bigint").alias("terms"), "mrr", "recall_1",
                          "recall_10", "ndcg_10")


def topic_map(spark: SparkSession, root: str, k: int = 20, report_dir: str | None = None) -> DataFrame:
    """The curated papers in k topics: each paper's topic, its place from the most typical paper on, and the topic's own terms.

    The number of papers per topic and submission year is written as the report ``topic_years``.
    """
    latest = materialize(spark, curated_latest(spark, root).select("id", "title", "abstract", "submitted"))
    vectors = materialize(spark, _field(spark, root, "abstract").join(latest.select("id"), "id", "left_semi"))
    topics = materialize(spark, TM.topics_of(vectors, k))
    _, _, weights = _tfidf(spark, latest)
    terms = materialize(spark, TM.naming_terms(weights.filter("field = 'abstract'").select("id", "term", "weight"), topics))
    years = topics.join(latest, "id").groupBy("topic", F.year("submitted").alias("year")).agg(F.count(F.lit(1)).alias("papers"))
    write_report(years.join(terms, "topic", "left").withColumn("terms", F.array_join("terms", " ")), report_dir or scratch_path(spark, "topic-years"), "topic_years", order=["topic", "year"])
    placed = TM.typical_first(vectors, topics).join(F.broadcast(terms), "topic", "left")
    return placed.select("id", "topic", "place", F.coalesce("terms", F.array().cast("array<string>")).alias("terms"))


def approximate_search(spark: SparkSession, root: str, k: int = 10, num_candidates: int | None = None,
                       n_cells: int | None = None) -> DataFrame:
    """Approximate nearest abstracts for every title vector, within a candidate budget.

    The budget defaults to max(100, 20k) index rows per query; probing the
    cells that hold them is what keeps the search sub-quadratic.
    """
    abstracts = abstract_vectors(spark, root)
    titles = materialize(spark, _field(spark, root, "title").withColumnRenamed("id", "query_id"))
    return ANN.ann_join(titles, abstracts, k, num_candidates=num_candidates, n_cells=n_cells)


def comparison_papers(spark: SparkSession, root: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Ids with both a title and an abstract vector, with cleaned text, categories and label.

    The text is that of the id's raw row with the latest valid update date;
    ``n`` draws a repeatable hash sample instead of taking every id.
    """
    latest = latest_paper_vectors(spark, root)
    both = (latest.groupBy("id").agg(F.count_distinct("field").alias("_f"))
            .filter(F.col("_f") == 2).select("id"))
    texts = E.paper_texts(raw_papers(spark, root))
    papers = both.join(texts, "id", "left").select(
        "id", clean_text("title").alias("title"), clean_text("abstract").alias("abstract"),
        F.coalesce("cats", F.array().cast("array<string>")).alias("cats"))
    papers = papers.withColumn("primary", E.primary_label("cats"))
    if n is not None:
        papers = E.hash_sample(papers, n, seed)
    return materialize(spark, papers)


def _clustering_scores(spark: SparkSession, clusters: DataFrame, papers: DataFrame) -> dict:
    scored = KM.agreement(materialize(spark, clusters.join(papers.select("id", "primary"), "id"))).first()
    return {"v_measure": scored["v_measure"], "nmi": scored["nmi"]}


def _dense_model_row(spark: SparkSession, name: str, titles: DataFrame, abstracts: DataFrame,
                     papers: DataFrame, time_s: float, k: int, restarts: int, seed: int) -> dict:
    dim = abstracts.select(F.size("embedding").alias("d")).first()["d"]
    neighbours = E.nearest_neighbours(abstracts, k)
    overlap = E.neighbour_category_overlap(neighbours, abstracts, papers, k).first()["overlap"]
    metrics = E.retrieval_metrics(E.relevant_ranks(titles, abstracts)).first()
    n_labels = papers.select("primary").distinct().count()
    clusters = KM.kmeans(abstracts, n_labels, restarts, seed)
    return {"model": name, "dim": dim, "time_s": time_s, "overlap": overlap,
            **{m: metrics[m] for m in ("mrr", "recall_1", "recall_10", "ndcg_10")},
            **_clustering_scores(spark, clusters, papers)}


def _tfidf_model_row(spark: SparkSession, papers: DataFrame, k: int, restarts: int, seed: int,
                     max_features: int) -> dict:
    start = time.perf_counter()
    papers_t, vocab, weights = _tfidf(spark, papers.select("id", "title", "abstract"), max_features)
    weights = materialize(spark, weights)
    elapsed = time.perf_counter() - start
    terms = vocab.count()
    metrics = E.retrieval_metrics(_own_keyword_ranks(papers_t, weights)).first()
    abstracts = materialize(spark, TF.sparse_field_vectors(weights, papers_t, ("abstract",)).select("id", "terms", "weights"))
    neighbours = TF.sparse_neighbours(abstracts, k)
    overlap = E.neighbour_category_overlap(neighbours, abstracts, papers, k).first()["overlap"]
    n_labels = papers.select("primary").distinct().count()
    clusters = KM.kmeans_features(materialize(spark, TF.sparse_features(abstracts, max(terms, 1))),
                                  n_labels, restarts, seed)
    return {"model": "tfidf", "dim": terms, "time_s": elapsed, "overlap": overlap,
            **{m: metrics[m] for m in ("mrr", "recall_1", "recall_10", "ndcg_10")},
            **_clustering_scores(spark, clusters, papers)}


COMPARISON_SCHEMA = ("model string, dim int, time_s double, overlap double, mrr double, recall_1 double, "
                     "recall_10 double, ndcg_10 double, v_measure double, nmi double")


def compare_encoders(spark: SparkSession, root: str, encoders=None, n: int | None = None, seed: int = 42,
                     k: int = 10, restarts: int = 10, max_features: int = 50000) -> DataFrame:
    """One evaluation row per model on one set of papers: the stored vectors ('given'),
    each encoder passed in (by its ``name``), and the TF-IDF baseline ('tfidf').

    Every score is a distributed job over the whole set; only the one-row
    results meet on the driver to form the table. ``time_s`` is the time to
    embed titles and abstracts (0 for stored vectors; fitting and weighting
    for TF-IDF).
    """
    from paperlake.functions.encoders import HashingEncoder, embed

    encoders = [HashingEncoder(64)] if encoders is None else list(encoders)
    papers = comparison_papers(spark, root, n, seed)
    latest = latest_paper_vectors(spark, root)
    rows = []
    given_t = materialize(spark, E.field_vectors(latest, "title").join(papers.select("id"), "id", "left_semi"))
    given_a = materialize(spark, E.field_vectors(latest, "abstract").join(papers.select("id"), "id", "left_semi"))
    rows.append(_dense_model_row(spark, "given", given_t, given_a, papers, 0.0, k, restarts, seed))
    for encoder in encoders:
        start = time.perf_counter()
        titles = materialize(spark, papers.select("id", embed("title", encoder).alias("embedding")))
        abstracts = materialize(spark, papers.select("id", embed("abstract", encoder).alias("embedding")))
        elapsed = time.perf_counter() - start
        name = getattr(encoder, "name", type(encoder).__name__)
        rows.append(_dense_model_row(spark, name, titles, abstracts, papers, elapsed, k, restarts, seed))
    rows.append(_tfidf_model_row(spark, papers, k, restarts, seed, max_features))
    return spark.createDataFrame([tuple(r[c] for c in ("model", "dim", "time_s", "overlap", "mrr", "recall_1",
                                                         "recall_10", "ndcg_10", "v_measure", "nmi"))
                                  for r in rows], COMPARISON_SCHEMA)


def judged_search_quality(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """How well vectors and keywords find the papers that readers judged relevant, for each judged question.

    The means of each method are also written as the report ``search_quality``.
    """
    latest = _field(spark, root, "abstract")
    texts = E.paper_texts(raw_papers(spark, root)).select("id", clean_text("abstract").alias("abstract"))
    papers = materialize(spark, latest.join(texts, "id"))
    asked = questions_with_text(read_table(spark, root, "questions")).select("query_id", "question")
    asked = asked.join(read_table(spark, root, "question_vectors"), "query_id")
    relevant = JU.relevant_papers(read_table(spark, root, "judgements")).join(papers.select("id"), "id", "left_semi")
    relevant = materialize(spark, relevant.join(asked.select("query_id"), "query_id", "left_semi").select("query_id", "id"))
    asked = materialize(spark, asked.join(relevant.select("query_id").distinct(), "query_id", "left_semi"))
    ranks = (JU.vector_ranks(asked, papers, relevant).withColumn("method", F.lit("vectors"))
             .unionByName(JU.question_keyword_ranks(asked, papers, relevant).withColumn("method", F.lit("keywords"))))
    quality = materialize(spark, JU.quality_by_question(ranks))
    write_report(JU.quality_by_method(quality), report_dir or scratch_path(spark, "search-quality"), "search_quality", order=["method"])
    return quality
