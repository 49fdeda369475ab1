"""Content reports: story placements, their matched articles, rankings and join audits.

A placement is matched to its article by url_key (see functions.keys.url_key).
The current-article side is one row per key, so the join never fans out;
Spark's adaptive execution broadcasts it when its runtime size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listlens.functions.keys import url_key
from listlens.functions.numeric import round_div
from listlens.operators.prepare import keyed_placements, latest_articles
from listlens.settings import DEFAULT_AS_OF, as_date

POSITION_BANDS = ["high", "medium", "low"]


def _title(c: str = "article_title") -> Column:
    return F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit("Unknown"))


def _blank(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def _zero(c: str, kind: str = "bigint") -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(kind)


def content_summary(placements: DataFrame) -> DataFrame:
    """Placements, distinct articles (URL, else title), unique and total clicks over all rows."""
    article = F.coalesce(F.nullif(F.col("url"), F.lit("")), F.col("article_title"))
    return placements.agg(
        F.count(F.lit(1)).alias("placements"),
        F.countDistinct(article).alias("unique_articles"),
        F.coalesce(F.sum("unique_clicks"), F.lit(0)).cast("bigint").alias("unique_clicks"),
        F.coalesce(F.sum("non_unique_clicks"), F.lit(0)).cast("bigint").alias("total_clicks"),
    ).withColumn("total_article_clicks", F.col("unique_clicks"))


def top_articles(placements: DataFrame, n: int = 40) -> DataFrame:
    """The n most-clicked placements of any type, ranked, with bar width relative to the top."""
    order = [F.desc_nulls_last("unique_clicks"), F.asc_nulls_last("article_title"),
             F.asc_nulls_last("issue_date"), F.asc_nulls_last("url")]
    top = placements.orderBy(*order).limit(n)
    ranked = top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        _title().alias("title"), F.col("issue_name").alias("issue"), "issue_date",
        _blank("url").alias("url"),
        F.coalesce(F.initcap("type"), F.lit("Unknown")).alias("type"),
        _zero("story_position", "int").alias("story_position"),
        _blank("position_category").alias("position_category"),
        _zero("unique_clicks").alias("unique_clicks"),
        _zero("non_unique_clicks").alias("total_clicks"))
    top_clicks = F.max("unique_clicks").over(Window.partitionBy(F.lit(1)))
    scale = F.when(top_clicks == 0, F.lit(1)).otherwise(top_clicks)
    return (ranked.withColumn("bar_width", round_div("unique_clicks * 100", scale, 0).cast("int"))
            .orderBy("rank"))


def content_drill(placements: DataFrame, articles: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every non-game placement matched to its current article, most clicked first."""
    keyed = keyed_placements(placements)
    current = latest_articles(articles, as_of).drop("post_id")
    return (keyed.join(current, "url_key", "inner").select(
        _title().alias("title"), _blank("url").alias("url"), _blank("issue_name").alias("issue_name"),
        "issue_date", "type",
        _zero("unique_clicks").alias("unique_clicks"), _zero("non_unique_clicks").alias("total_clicks"),
        _zero("story_position", "int").alias("story_position"),
        _blank("position_category").alias("position_category"),
        "categories", "tags", "written_by")
        .orderBy(F.desc("unique_clicks"), F.asc("title"), F.asc("issue_date")))


def _items(c: str) -> Column:
    """Distinct non-empty trimmed items of a comma-separated list."""
    return F.array_distinct(F.filter(F.transform(F.split(F.col(c), ","), lambda x: F.trim(x)), lambda x: x != ""))


def filter_content(drill: DataFrame, position_category: str | None = None, position=None,
                   author: str | None = None, category: str | None = None, tag: str | None = None,
                   title: str | None = None) -> DataFrame:
    """Scope drill rows by facets; absent facets do not filter."""
    out = drill
    if position_category is not None:
        out = out.filter(F.col("position_category") == position_category)
    if position is not None:
        want = 0 if str(position).lower() == "none" else int(position)
        out = out.filter(F.col("story_position") == want)
    if author is not None:
        out = out.filter(F.col("written_by") == author)
    if category is not None:
        out = out.filter(F.array_contains(F.transform(F.split("categories", ","), lambda x: F.trim(x)), category))
    if tag is not None:
        out = out.filter(F.array_contains(F.transform(F.split("tags", ","), lambda x: F.trim(x)), tag))
    if title is not None:
        out = out.filter(F.lower("title").contains(title.lower()))
    return out


def _rank_labels(labelled: DataFrame, n: int, min_articles: int = 1) -> DataFrame:
    agg = (labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("articles"),
        F.sum("unique_clicks").cast("bigint").alias("unique_clicks"),
        F.sum("total_clicks").cast("bigint").alias("total_clicks"))
        .filter(F.col("articles") >= min_articles))
    mean = (F.col("unique_clicks") / F.col("articles")).cast("double")
    order = [F.desc("_mean"), F.asc("label")]
    top = agg.withColumn("_mean", mean).orderBy(*order).limit(n)
    return (top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "label", "articles",
        "unique_clicks", "total_clicks",
        round_div("unique_clicks", "articles", 0).cast("bigint").alias("avg_unique"),
        round_div("total_clicks", "articles", 0).cast("bigint").alias("avg_total"))
        .orderBy("rank"))


def top_categories(drill: DataFrame, n: int = 10) -> DataFrame:
    """Categories by mean unique clicks per placement; a placement counts in full for each."""
    return _rank_labels(drill.select(F.explode(_items("categories")).alias("label"),
                                     "unique_clicks", "total_clicks"), n)


def top_tags(drill: DataFrame, n: int = 10, min_articles: int = 1) -> DataFrame:
    """Tags by mean unique clicks, among tags on at least min_articles placements."""
    return _rank_labels(drill.select(F.explode(_items("tags")).alias("label"),
                                     "unique_clicks", "total_clicks"), n, min_articles)


def top_authors(drill: DataFrame, n: int = 10) -> DataFrame:
    """Authors by mean unique clicks per placement."""
    return _rank_labels(drill.select(F.col("written_by").alias("label"),
                                     "unique_clicks", "total_clicks"), n)


def position_performance(drill: DataFrame) -> DataFrame:
    """Clicks by story position band."""
    order = F.array_position(F.array(*[F.lit(b) for b in POSITION_BANDS]), F.col("position_category"))
    return (drill.filter(F.col("position_category").isin(POSITION_BANDS))
            .groupBy("position_category").agg(
                F.count(F.lit(1)).alias("placements"),
                F.sum("unique_clicks").cast("bigint").alias("unique_clicks"),
                F.sum("total_clicks").cast("bigint").alias("total_clicks"))
            .select("position_category", "placements", "unique_clicks", "total_clicks",
                    round_div("unique_clicks", "placements", 1).alias("avg_unique"),
                    round_div("total_clicks", "placements", 1).alias("avg_total"))
            .orderBy(order))


def sleeper_hits(drill: DataFrame, n: int = 10) -> DataFrame:
    """Low-position placements with the most unique clicks."""
    order = [F.desc("unique_clicks"), F.asc_nulls_last("title"), F.asc_nulls_last("issue_date"),
             F.asc_nulls_last("url")]
    top = drill.filter(F.col("position_category") == "low").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "title", "url", "issue_name", "issue_date", "story_position",
                      "unique_clicks", "total_clicks", "written_by").orderBy("rank")


def content_type_breakdown(drill: DataFrame) -> DataFrame:
    """Placements and clicks per normalised placement type."""
    label = F.coalesce(F.nullif(F.lower(F.trim("type")), F.lit("")), F.lit("unknown"))
    return (drill.groupBy(label.alias("type_label")).agg(
        F.count(F.lit(1)).alias("placements"),
        F.sum("unique_clicks").cast("bigint").alias("unique_clicks"),
        F.sum("total_clicks").cast("bigint").alias("total_clicks"))
        .withColumn("avg_unique", round_div("unique_clicks", "placements", 1))
        .orderBy(F.desc("unique_clicks"), F.asc("type_label")))


def unclicked_articles(articles: DataFrame, placements: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Audit: published article versions whose URL key matches no placement of any type."""
    as_of = as_date(as_of)
    candidates = (articles.filter(F.col("published_date").isNull()
                                  | (F.to_date("published_date") < F.lit(as_of)))
                  .withColumn("url_key", url_key("article_url")))
    placed = placements.select(url_key("url").alias("url_key")).filter(F.col("url_key").isNotNull()).distinct()
    return (candidates.join(placed, "url_key", "left_anti")
            .select("post_id", "article_url", "categories", "published_date")
            .orderBy(F.desc_nulls_last("published_date"), F.asc("post_id")))


def orphan_placements(placements: DataFrame, articles: DataFrame, n: int = 100) -> DataFrame:
    """Audit: the most-clicked non-game placements whose URL key matches no article."""
    keys = articles.select(url_key("article_url").alias("url_key")).filter(F.col("url_key").isNotNull()).distinct()
    order = [F.desc_nulls_last("unique_clicks"), F.asc_nulls_last("article_title"),
             F.asc_nulls_last("issue_date"), F.asc_nulls_last("url")]
    return (keyed_placements(placements).join(keys, "url_key", "left_anti")
            .orderBy(*order).limit(n)
            .select("article_title", "url", "issue_name", "issue_date", "type", "unique_clicks"))


def find_url(placements: DataFrame, articles: DataFrame, fragment: str = "sleep") -> DataFrame:
    """Audit: placement and article rows whose URL contains a fragment, ignoring case."""
    frag = fragment.lower()
    from_placements = placements.filter(F.lower("url").contains(frag)).select(
        F.lit("placement").alias("source"), "url", F.lit(None).cast("string").alias("categories"),
        "issue_name")
    from_articles = articles.filter(F.lower("article_url").contains(frag)).select(
        F.lit("article").alias("source"), F.col("article_url").alias("url"), "categories",
        F.lit(None).cast("string").alias("issue_name"))
    return from_placements.unionByName(from_articles)


def placement_type_trend(placements: DataFrame) -> DataFrame:
    """Unique and total clicks per normalised placement type and ISO issue week, for all placements.

    Shows how editorial, sponsor and other slots perform over time; the type is
    trimmed and lower-cased ('unknown' when missing) and weeks start on Monday.
    """
    label = F.coalesce(F.nullif(F.lower(F.trim("type")), F.lit("")), F.lit("unknown"))
    return (placements.groupBy(F.trunc("issue_date", "week").alias("week_start"), label.alias("type_label"))
            .agg(F.count(F.lit(1)).alias("placements"),
                 F.coalesce(F.sum("unique_clicks"), F.lit(0)).cast("bigint").alias("unique_clicks"),
                 F.coalesce(F.sum("non_unique_clicks"), F.lit(0)).cast("bigint").alias("total_clicks"))
            .withColumn("avg_unique", round_div("unique_clicks", "placements", 1))
            .orderBy("week_start", "type_label"))
