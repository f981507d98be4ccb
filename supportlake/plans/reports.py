"""Analyst reports over the analysis table (and, where noted, the fact and master tables).

Each report is a grouped aggregate, so Spark combines map-side before its
shuffle and the few, heavily skewed group keys (partners, partner types,
hours, regions) cost nothing extra. Percentiles use ``exact_percentiles``,
which never gathers a group into one task. Shares divide by a total computed
over the already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.topics import TOPICS
from ..operators.ranking import best_per_group, exact_percentiles
from ..operators.temporal import counts_near_events


def _share(part: str | Column, whole: Window) -> Column:
    p = F.col(part) if isinstance(part, str) else part
    return p / F.sum(p).over(whole)


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def top_repeat_requesters(a: DataFrame, k: int = 20) -> DataFrame:
    per = (a.groupBy("investor_id")
            .agg(F.min("investor_name").alias("investor_name"), F.count(F.lit(1)).alias("ticket_count"),
                 F.min("created_at").alias("first_ticket_at"), F.max("created_at").alias("last_ticket_at"))
            .where(F.col("ticket_count") > 1))
    top = per.orderBy(F.desc("ticket_count"), F.asc("investor_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("ticket_count"), F.asc("investor_id"))))
    return ranked.select("rank", "investor_id", "investor_name", "ticket_count", "first_ticket_at", "last_ticket_at")


def ticket_trajectory_by_rank(a: DataFrame) -> DataFrame:
    per = a.groupBy(F.col("ticket_rank_for_investor").alias("ticket_rank"), "topic_category").agg(
        F.count(F.lit(1)).alias("tickets"))
    return per.withColumn("share_of_rank", _share("tickets", Window.partitionBy("ticket_rank")))


def tickets_by_region(a: DataFrame) -> DataFrame:
    per = a.groupBy("investor_region").agg(F.count(F.lit(1)).alias("tickets"),
                                           F.countDistinct("investor_id").alias("investors"))
    return per.withColumn("tickets_per_investor", _ratio(F.col("tickets"), F.col("investors")))


def partner_demand_per_investor(partners: DataFrame, enriched_investors: DataFrame, a: DataFrame) -> DataFrame:
    inv = enriched_investors.where(F.col("partner_id").isNotNull()).groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("investors"))
    tix = a.where(F.col("partner_id").isNotNull()).groupBy("partner_id").agg(F.count(F.lit(1)).alias("tickets"))
    out = partners.join(inv, "partner_id", "left").join(tix, "partner_id", "left")
    investors = F.coalesce("investors", F.lit(0)).cast("long")
    tickets = F.coalesce("tickets", F.lit(0)).cast("long")
    return out.select("partner_id", "partner_name", "partner_type", investors.alias("investors"),
                      tickets.alias("tickets"), _ratio(tickets, investors).alias("tickets_per_investor"))


def resolution_time_by_partner(a: DataFrame, partners: DataFrame) -> DataFrame:
    done = a.where(F.col("resolution_hours").isNotNull())
    stats = done.groupBy("partner_id").agg(F.count(F.lit(1)).alias("resolved_tickets"),
                                           F.avg("resolution_hours").alias("avg_resolution_hours"))
    pct = exact_percentiles(done, ["partner_id"], "resolution_hours", [0.5, 0.9],
                            ["median_resolution_hours", "p90_resolution_hours"]).drop("n")
    names = best_per_group(partners, ["partner_id"], [F.col("partner_name")], ["partner_name"])
    out = _null_safe_join(_null_safe_join(stats, pct, ["partner_id"]), names, ["partner_id"])
    return out.select("partner_id", "partner_name", "resolved_tickets", "avg_resolution_hours",
                      "median_resolution_hours", "p90_resolution_hours")


def partner_type_comparison(a: DataFrame) -> DataFrame:
    per = a.groupBy("partner_type").agg(
        F.count(F.lit(1)).alias("tickets"), F.countDistinct("investor_id").alias("investors"),
        F.countDistinct("partner_id").alias("partners"), F.avg("resolution_hours").alias("avg_resolution_hours"),
        F.count_if(F.col("topic_category") == "close_critical").alias("_cc"))
    return per.select("partner_type", "tickets", "investors", "partners", "avg_resolution_hours",
                      _ratio(F.col("_cc"), F.col("tickets")).alias("close_critical_share"))


def resolution_time_by_local_hour(a: DataFrame) -> DataFrame:
    done = a.where(F.col("resolution_hours").isNotNull()).withColumnRenamed("ticket_created_local_hour", "local_hour")
    stats = done.groupBy("local_hour").agg(F.count(F.lit(1)).alias("tickets"),
                                           F.avg("resolution_hours").alias("avg_resolution_hours"))
    med = exact_percentiles(done, ["local_hour"], "resolution_hours", [0.5], ["median_resolution_hours"]).drop("n")
    return _null_safe_join(stats, med, ["local_hour"]).select(
        "local_hour", "tickets", "avg_resolution_hours", "median_resolution_hours")


def contact_share_by_local_hour(a: DataFrame) -> DataFrame:
    per = a.groupBy(F.col("ticket_created_local_hour").alias("local_hour")).agg(F.count(F.lit(1)).alias("tickets"))
    return per.withColumn("share", _share("tickets", Window.partitionBy()))


def staffing_load_by_region_hour(a: DataFrame) -> DataFrame:
    per = a.groupBy("investor_region", F.hour("created_at").alias("utc_hour")).agg(F.count(F.lit(1)).alias("tickets"))
    days = a.agg(F.countDistinct(F.to_date("created_at")).alias("_days"), F.lit(1).alias("_c"))
    out = per.withColumn("_c", F.lit(1)).join(days, "_c")
    return out.select("investor_region", "utc_hour", "tickets",
                      _share("tickets", Window.partitionBy("investor_region")).alias("share_of_region"),
                      _ratio(F.col("tickets"), F.col("_days")).alias("avg_per_day"))


def volume_by_days_to_close(a: DataFrame) -> DataFrame:
    return (a.where(F.col("days_to_close").isNotNull())
             .groupBy("days_to_close", "topic_category").agg(F.count(F.lit(1)).alias("tickets")))


def priority_vs_close_size(a: DataFrame) -> DataFrame:
    return (a.where(F.col("days_to_close").isNotNull())
             .groupBy("priority").agg(F.count(F.lit(1)).alias("tickets"),
                                      F.avg("total_committed_aum").alias("avg_committed_aum"),
                                      F.max("total_committed_aum").alias("max_committed_aum")))


def tickets_per_close_window(closes: DataFrame, a: DataFrame, tolerance_days: int = 30) -> DataFrame:
    """Every close with the partner's analysis tickets created within the tolerance, by side."""
    per_day = (a.where(F.col("partner_id").isNotNull())
                .groupBy("partner_id", F.to_date("created_at").alias("_day")).agg(F.count(F.lit(1)).alias("_n")))
    near = counts_near_events(per_day, ["partner_id"], "_day", "_n", closes.where(F.col("partner_id").isNotNull()),
                              "scheduled_close_date", "close_id", tolerance_days)
    out = closes.join(near, "close_id", "left")
    before, on, after = (F.coalesce(c, F.lit(0)).cast("long") for c in ("before", "on", "after"))
    return out.select("close_id", "partner_id", "fund_name", "scheduled_close_date",
                      (before + on + after).alias("tickets"), before.alias("tickets_before"),
                      on.alias("tickets_on"), after.alias("tickets_after"))


def close_adjacent_activity_by_partner(a: DataFrame) -> DataFrame:
    per = a.groupBy("partner_id").agg(F.count(F.lit(1)).alias("tickets"),
                                      F.count("days_to_close").alias("close_adjacent_tickets"))
    return per.withColumn("close_adjacent_share", _ratio(F.col("close_adjacent_tickets"), F.col("tickets")))


def compliance_friction_by_partner(a: DataFrame) -> DataFrame:
    per = a.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("topic_category") == "compliance").alias("compliance_tickets"),
        F.count_if(F.col("primary_topic") == "kyc").alias("kyc_tickets"))
    return per.select("partner_id", "tickets", "compliance_tickets",
                      _ratio(F.col("compliance_tickets"), F.col("tickets")).alias("compliance_share"), "kyc_tickets")


def investor_regions(investors: DataFrame, resolved_countries: DataFrame, countries: DataFrame) -> DataFrame:
    """(investor_id, place_id, region) through the country waterfall; NULL when unknown."""
    regions = best_per_group(countries, ["cca3"], [F.col("common_name"), F.col("region")], ["region"])
    place = resolved_countries.select(F.col("source_country_name").alias("_text"), "place_id")
    inv = investors.select("investor_id", F.trim("country").alias("_text"))
    return (inv.join(place, "_text", "left")
               .join(regions.withColumnRenamed("cca3", "place_id"), "place_id", "left")
               .select("investor_id", "place_id", "region"))


def capital_share_by_region(closes: DataFrame, enriched_investors: DataFrame, regions: DataFrame) -> DataFrame:
    """Completed-close capital split evenly over each partner's investors, summed by region."""
    capital = (closes.where((F.col("close_status") == "completed") & F.col("partner_id").isNotNull())
                     .groupBy("partner_id").agg(F.sum("total_committed_aum").alias("_capital"))
                     .where(F.col("_capital").isNotNull()))
    members = enriched_investors.where(F.col("partner_id").isNotNull()).select("investor_id", "partner_id")
    sizes = members.groupBy("partner_id").agg(F.count(F.lit(1)).alias("_members"))
    share = capital.join(sizes, "partner_id").select(
        "partner_id", (F.col("_capital").cast("double") / F.col("_members")).alias("_each"))
    alloc = members.join(share, "partner_id").join(regions.select("investor_id", "region"), "investor_id", "left")
    per = alloc.groupBy(F.col("region").alias("investor_region")).agg(
        F.count(F.lit(1)).alias("investors"), F.sum("_each").alias("allocated_aum"))
    return per.withColumn("aum_share", _share("allocated_aum", Window.partitionBy()))


def market_penetration_by_country(countries: DataFrame, regions: DataFrame, market_sizes: DataFrame) -> DataFrame:
    names = best_per_group(countries, ["cca3"], [F.col("common_name")], ["common_name"])
    investors = (regions.where(F.col("place_id").isNotNull()).groupBy(F.col("place_id").alias("cca3"))
                        .agg(F.countDistinct("investor_id").alias("investors")))
    sizes = best_per_group(
        market_sizes.where(F.col("addressable_investors").isNotNull())
                    .select(F.upper(F.trim("cca3")).alias("cca3"), "as_of_year", "addressable_investors"),
        ["cca3"], [-F.col("as_of_year"), F.col("addressable_investors")], ["addressable_investors"])
    out = names.join(investors, "cca3", "left").join(sizes, "cca3", "left")
    inv = F.coalesce("investors", F.lit(0)).cast("long")
    return out.select("cca3", "common_name", inv.alias("investors"), "addressable_investors",
                      _ratio(inv, F.col("addressable_investors")).alias("penetration"))


def kyc_share_by_jurisdiction(a: DataFrame) -> DataFrame:
    per = a.groupBy("place_id").agg(F.count(F.lit(1)).alias("tickets"),
                                    F.count_if(F.col("primary_topic") == "kyc").alias("kyc_tickets"))
    return per.withColumn("kyc_share", _ratio(F.col("kyc_tickets"), F.col("tickets")))


def regional_sla_breach_rates(sla: DataFrame, a: DataFrame) -> DataFrame:
    targets = sla.dropDuplicates(["region", "priority"]).select(
        "region", "priority", F.col("resolution_hours").alias("_target"))
    # Targets are few: broadcast them to the tickets and aggregate map-side,
    # instead of shuffling every ticket onto a (region, priority) key.
    rows = a.select(F.col("investor_region").alias("region"), "priority", "resolution_hours")
    per = (rows.join(targets, ["region", "priority"])
               .groupBy("region", "priority").agg(
                   F.count("resolution_hours").alias("resolved_tickets"),
                   F.count_if(F.col("resolution_hours") > F.col("_target")).alias("breaches")))
    out = targets.select("region", "priority").join(per, ["region", "priority"], "left")
    resolved = F.coalesce("resolved_tickets", F.lit(0)).cast("long")
    breaches = F.coalesce("breaches", F.lit(0)).cast("long")
    return out.select("region", "priority", resolved.alias("resolved_tickets"), breaches.alias("breaches"),
                      _ratio(breaches, resolved).alias("breach_rate"))


def topic_by_partner_matrix(fact: DataFrame) -> DataFrame:
    wide = fact.groupBy("partner_id").pivot("primary_topic", list(TOPICS)).agg(F.count(F.lit(1)))
    cols = [F.coalesce(F.col(f"`{t}`"), F.lit(0)).cast("long").alias(t.replace("-", "_")) for t in TOPICS]
    out = wide.select("partner_id", *cols)
    return out.withColumn("total", sum((F.col(t.replace("-", "_")) for t in TOPICS), F.lit(0)).cast("long"))


def rm_workload_balance(managers: DataFrame, investors: DataFrame, fact: DataFrame) -> DataFrame:
    managed = investors.where(F.col("relationship_manager_id").isNotNull()).select(
        "investor_id", F.col("relationship_manager_id").alias("rm_id"))
    inv = managed.groupBy("rm_id").agg(F.count(F.lit(1)).alias("_inv"))
    tix = (fact.where(F.col("investor_id").isNotNull()).select("investor_id", "resolution_method")
               .join(managed, "investor_id")
               .groupBy("rm_id").agg(F.count(F.lit(1)).alias("_tix"),
                                     F.count_if(F.col("resolution_method") == "rm_email").alias("_rm")))
    out = managers.select("rm_id", "rm_name").join(inv, "rm_id", "left").join(tix, "rm_id", "left")
    investors_n = F.coalesce("_inv", F.lit(0)).cast("long")
    tickets_n = F.coalesce("_tix", F.lit(0)).cast("long")
    out = out.select("rm_id", "rm_name", investors_n.alias("investors"), tickets_n.alias("tickets"),
                     F.coalesce("_rm", F.lit(0)).cast("long").alias("rm_raised_tickets"))
    # The overall rate is one aggregate row joined back, not a window over every manager.
    overall = out.agg(_ratio(F.sum("tickets"), F.sum("investors")).alias("_overall"), F.lit(1).alias("_c"))
    tpi = _ratio(F.col("tickets"), F.col("investors"))
    return (out.withColumn("_c", F.lit(1)).join(overall, "_c")
               .select("rm_id", "rm_name", "investors", "tickets", "rm_raised_tickets", tpi.alias("tickets_per_investor"),
                       _ratio(tpi, F.col("_overall")).alias("load_ratio")))


def tag_dimension(tickets: DataFrame) -> DataFrame:
    """One row per ticket and distinct tag, with the tag's first 1-based position among non-empty pieces."""
    pieces = F.filter(F.transform(F.split(F.col("tags"), ","), lambda x: F.trim(x)), lambda x: x != "")
    numbered = F.transform(pieces, lambda x, i: F.struct(x.alias("tag"), (i + 1).alias("tag_position")))
    firsts = F.filter(numbered, lambda s: F.array_position(pieces, s["tag"]) == s["tag_position"])
    return (tickets.select("ticket_id", F.explode(firsts).alias("t"))
                   .select("ticket_id", "t.tag", F.col("t.tag_position").cast("int").alias("tag_position")))
