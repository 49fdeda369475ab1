"""What click events tell: arrival after a send, scanners, sponsors' links, related links, and an audit of the counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listlens.functions.keys import email_key, is_blank, stripped, url_key
from listlens.functions.numeric import round_div
from listlens.operators.prepare import keyed_placements, qualifying_campaigns
from listlens.settings import DEFAULT_AS_OF, as_date


def click_arrival_curve(clicks: DataFrame, campaigns: DataFrame, as_of=DEFAULT_AS_OF, min_age: int = 30) -> DataFrame:
    """Share of the clicks on standard sends that have arrived by each day after the send.

    A click belongs to the latest send of its issue's name that was not after it. Only
    sends at least min_age days old count, as younger ones are still collecting clicks.

    Clicks are first counted by name and time. Each name's sends, few in number, then go
    along as a sorted list in which a click finds its own, so no click meets several sends.
    """
    last_day = F.date_sub(F.lit(as_date(as_of)), min_age)
    sends = (
        qualifying_campaigns(campaigns, as_of).where("name is not null").groupBy("name", "sent_at")
        .agg(F.max(F.coalesce(F.col("is_standard"), F.lit(False)) & (F.to_date("sent_at") <= last_day)).alias("counts"))
        .groupBy("name").agg(F.sort_array(F.collect_list(F.struct("sent_at", "counts")), asc=False).alias("sends")))
    counted = clicks.where("clicked_at is not null and issue_name is not null").groupBy(F.col("issue_name").alias("name"), "clicked_at").agg(F.count("*").alias("n"))
    days = (
        counted.join(sends, "name").withColumn("send", F.expr("try_element_at(filter(sends, s -> s.sent_at <= clicked_at), 1)")).where("send.counts")
        .groupBy(F.datediff(F.to_date("clicked_at"), F.to_date("send.sent_at")).alias("day")).agg(F.sum("n").alias("clicks")))
    # From here on there is a row for each day.
    return (
        days.withColumns({"arrived": F.sum("clicks").over(Window.orderBy("day")), "_all": F.sum("clicks").over(Window.partitionBy())})
        .select("day", "clicks", "arrived", round_div("arrived * 100", "_all", 1, when_zero=None).alias("arrived_pct")).orderBy("day"))


def send_click_audit(campaigns: DataFrame, clicks: DataFrame, placements: DataFrame) -> DataFrame:
    """Per campaign name: reported clicks, recorded click events and clicks on its stories.

    Names are compared as exact text and NULL is one of them. A sum is NULL where a source
    has nothing to add, which differs from no clicks.
    """
    sent = campaigns.groupBy("name").agg(F.count("*").alias("sends"), F.sum("clicks").alias("reported_clicks"))
    # Equal rows are merged first, so a mailbox with very many clicks is spread over tasks.
    events = (
        clicks.groupBy(*clicks.columns).agg(F.count("*").alias("n"))
        .groupBy(F.col("issue_name").alias("name")).agg(F.sum("n").alias("events"), F.count("*").alias("distinct_events")))
    placed = placements.groupBy(F.col("issue_name").alias("name")).agg(F.sum("non_unique_clicks").alias("placement_clicks"))
    counts, sums = ["sends", "events", "distinct_events"], ["reported_clicks", "placement_clicks"]
    # One row for each name and source, so a second aggregate joins them, NULL included.
    rows = sent.unionByName(events, allowMissingColumns=True).unionByName(placed, allowMissingColumns=True)
    merged = rows.groupBy("name").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts], *[F.sum(c).alias(c) for c in sums])
    return merged.select("name", "sends", "reported_clicks", "events", "distinct_events", "placement_clicks")


def clean_click_links(clicks: DataFrame) -> DataFrame:
    """Click events with a time and a non-blank e-mail: email_key, issue_name, clicked_at and link_url."""
    return clicks.where(F.col("clicked_at").isNotNull() & ~is_blank("email")).select(email_key("email").alias("email_key"), "issue_name", "clicked_at", "link_url")


def machine_clicks(clicks: DataFrame, links: int = 3, seconds: int = 10) -> DataFrame:
    """Clicks and clickers of each issue, with and without those of link scanners.

    A click is a machine's if it lies in a span of at most so many seconds in which its
    mailbox opened at least so many different links, of any issue. Repeats of a click count
    again but are no further link; a click without a link counts by its time alone.

    A scanner's mailbox may hold much of the table, so its clicks are looked through hour by
    hour, those near a border in both hours. Clicks are dealt out by mailbox and hour before
    they are merged, as the merging and both windows can then use the same partitions.
    """
    micros, length = seconds * 1_000_000, max(3600, 2 * seconds) * 1_000_000
    hours = (
        clean_click_links(clicks).withColumn("at", F.expr("timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', clicked_at)")).drop("clicked_at")
        .withColumn("hour", F.explode(F.expr(f"array_distinct(array(floor((at - {micros}) / {length}), floor((at + {micros}) / {length})))")))
        .repartition("email_key", "hour")
        # A few links of a moment are enough to tell whether a span has that many.
        .groupBy("email_key", "hour", "issue_name", "at")
        .agg(F.count("*").alias("n"), F.slice(F.sort_array(F.collect_set("link_url")), 1, links).alias("some_links")))
    by_time = Window.partitionBy("email_key", "hour").orderBy("at")
    opened = F.size(F.array_distinct(F.flatten(F.collect_list("some_links").over(by_time.rangeBetween(0, micros)))))
    judged = (
        hours.withColumn("begins_span", opened >= links).withColumn("is_machine", F.max("begins_span").over(by_time.rangeBetween(-micros, 0)))
        .where(F.expr(f"hour = floor(at / {length})")))
    by_clicker = judged.groupBy("issue_name", "email_key").agg(
        F.sum("n").alias("clicks"), F.sum(F.expr("if(is_machine, n, 0)")).alias("machine_clicks"))
    return by_clicker.groupBy("issue_name").agg(
        F.sum("clicks").alias("clicks"), F.sum("machine_clicks").alias("machine_clicks"),
        F.count("*").alias("clickers"), F.count_if(F.col("clicks") > F.col("machine_clicks")).alias("human_clickers"))


def sponsor_clicks_by_channel(clicks: DataFrame, placements: DataFrame, attributed: DataFrame) -> DataFrame:
    """Sponsor-link clicks per subscriber of each acquisition channel.

    A click is on a sponsor's link if its issue placed that link as a sponsor's, however
    often. People are those in the base, once in each of their channels. Clicks are counted
    per link and then per person before they meet other tables.
    """
    is_link = "issue_name is not null and url_key <> ''"
    sponsored = keyed_placements(placements).where(F.lower(stripped("type")) == "sponsor").where(is_link).select("issue_name", "url_key").distinct()
    counted = (
        clean_click_links(clicks).withColumn("url_key", url_key("link_url")).where(is_link)
        .groupBy("email_key", "issue_name", "url_key").agg(F.count("*").alias("n")))
    per_person = counted.join(sponsored, ["issue_name", "url_key"], "left_semi").groupBy("email_key").agg(F.sum("n").alias("n"))
    people = attributed.where("in_base and email_key <> ''").select("email_key", "source_label").distinct()
    return (
        people.join(per_person, "email_key", "left").groupBy("source_label")
        .agg(F.count("*").alias("subscribers"), F.count("n").alias("sponsor_clickers"), F.coalesce(F.sum("n"), F.lit(0)).alias("sponsor_clicks"))
        .withColumn("sponsor_clicks_per_subscriber", round_div("sponsor_clicks", "subscribers", 2)))


#: Links of a reader that one row pairs with those behind them in that reader's list.
_LINKS_PER_ROW = 64


def also_clicked(clicks: DataFrame, n: int = 5) -> DataFrame:
    """For each link, the n links whose readers are most alike, by shared over all readers of the two.

    Readers of the same links are counted together first, which merges mailboxes that open
    everything. A long list of links is dealt out in pieces, so no task pairs all of it: each
    piece is the rest of the list from some link on, of which only the first links are paired,
    with those behind them. So every two links meet once, and count for both directions.
    """
    alike = (
        clicks.where(~is_blank("email")).select(email_key("email").alias("reader"), url_key("link_url").alias("link")).where("link <> ''")
        .groupBy("reader").agg(F.sort_array(F.collect_set("link")).alias("links")).groupBy("links").agg(F.count("*").alias("readers")))
    pieces = (
        alike.withColumn("start", F.explode(F.expr(f"sequence(1, size(links), {_LINKS_PER_ROW})")))
        .select("readers", F.expr("slice(links, start, size(links))").alias("links")).repartition("links"))
    read = pieces.select("links", "readers", F.posexplode(F.slice("links", 1, _LINKS_PER_ROW)).alias("at", "link"))
    shared = (
        read.select("link", "readers", F.explode(F.expr("slice(links, at + 2, size(links))")).alias("related_link"))
        .groupBy("link", "related_link").agg(F.sum("readers").alias("shared_readers")))
    totals = read.groupBy("link").agg(F.sum("readers").alias("own"))
    similar = (
        shared.join(totals, "link").join(totals.select(F.col("link").alias("related_link"), F.col("own").alias("others")), "related_link")
        .withColumn("similarity", F.expr("shared_readers / (own + others - shared_readers)")))
    both = similar.selectExpr(
        "shared_readers", "similarity", "inline(array(struct(link, related_link), struct(related_link as link, link as related_link)))")
    ranked = Window.partitionBy("link").orderBy(F.desc("similarity"), F.desc("shared_readers"), "related_link")
    return (
        both.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= n)
        .select("link", "rank", "related_link", "shared_readers", "similarity"))
