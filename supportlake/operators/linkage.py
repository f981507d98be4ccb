"""Record linkage: ranked identity rules, fuzzy label matching, reference lookup.

``resolve_identity`` links each record to at most one candidate by an ordered
list of equality rules. The textbook form is a join on ``rule1 OR rule2 OR
rule3``, which Spark can only run as a nested loop. Here the preference
*within* a rule depends only on the candidate, so each rule's candidates are
first reduced to one per key (an aggregate, combined map-side). Records with the
same keys have the same candidate, so each distinct combination of keys is joined
once, key by key, against that reduced table and keeps its lowest-numbered
match. The records then meet these matches in a single join. There is no fan-out,
so a hot key (one shared desk address sending a tenth of all tickets) only meets
one candidate row, and AQE splits the hot partition of the record side.

``match_labels`` matches free-text labels against names by equality,
containment either way, or first-word prefix, without a cross join. The rule
"L contains N" implies that N's first q-gram (or N itself when shorter than q)
is one of L's substrings of that length, and symmetrically for "N contains L"
and for the prefix rule. So both sides emit short gram keys, an equi-join on
(length, gram) proposes candidate pairs, and the exact predicate then filters
them. Every matching pair is proposed, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranking import best_per_group


@dataclass(frozen=True)
class IdentityRule:
    """Records match candidates when ``record_key`` equals ``candidate_key`` (both non-NULL)."""
    name: str
    record_key: Column
    candidate_key: Column


def resolve_identity(records: DataFrame, record_id: str, candidates: DataFrame,
                     rules: Sequence[IdentityRule], prefer: Sequence[Column],
                     payload: Sequence[str], rule_col: str = "match_rule", asked: DataFrame | None = None,
                     details: DataFrame | None = None) -> DataFrame:
    """Left-join each record to its best candidate; see ``match_identities`` for the arguments."""
    matches = match_identities(records if asked is None else asked, candidates, rules, prefer, payload, rule_col, details)
    return join_identities(records, record_id, rules, matches)


def _record_keys(rules: Sequence[IdentityRule]) -> tuple[list[Column], Column]:
    """The different record keys of the rules, which may share one, and a text that stands for all of a record's keys."""
    own = list({id(r.record_key): r.record_key for r in rules}.values())
    # Texts are led by their lengths, so different keys never give the same text.
    return own, F.concat(*[F.coalesce(F.concat(F.length(k).cast("string"), F.lit(":"), k), F.lit("-")) for k in own])


def join_identities(records: DataFrame, record_id: str, rules: Sequence[IdentityRule], matches: DataFrame) -> DataFrame:
    """Left-join each record to its row of ``matches``, as ``match_identities`` gives them."""
    own, who = _record_keys(rules)
    # Records without keys match nothing; their ids spread them over all partitions.
    alone = F.concat(F.lit("\0"), F.col(record_id).cast("string"))
    named = F.when(F.col(record_id).isNotNull(), F.when(F.coalesce(*own).isNotNull(), who).otherwise(alone))
    return records.withColumn("_who", named).join(matches, "_who", "left").drop("_who")


def match_identities(asked: DataFrame, candidates: DataFrame, rules: Sequence[IdentityRule], prefer: Sequence[Column],
                     payload: Sequence[str], rule_col: str = "match_rule", details: DataFrame | None = None) -> DataFrame:
    """The best candidate for each combination of record keys in ``asked``, if there is one.

    The lowest-numbered rule that matches wins; within it, the candidate with
    the smallest ``prefer`` key (which must end in a unique column). Records
    without a match keep NULL ``payload`` and ``rule_col``. ``asked`` may be any rows
    that have at least the records' keys, and ``details`` may pass more columns of the
    candidates, by the first one of ``payload``.
    """
    own, who = _record_keys(rules)
    numbers = [next(n for n, k in enumerate(own) if k is r.record_key) for r in rules]
    # One row per candidate and rule, reduced to the best candidate per record
    # key in a single aggregate: one shuffle for all rules.
    cand_keys = F.array(*[F.struct(F.lit(i).alias("_rule"), F.lit(n).alias("_n"), r.candidate_key.alias("_key"))
                          for i, (r, n) in enumerate(zip(rules, numbers))])
    keyed = (candidates.select(F.explode(cand_keys).alias("_ck"),
                               *[p.alias(f"_o{j}") for j, p in enumerate(prefer)],
                               *[F.col(c) for c in payload])
                       .select("_ck.*", "*").drop("_ck")
                       .where(F.col("_key").isNotNull()))
    best = best_per_group(keyed, ["_n", "_key"], [F.col("_rule"), *[F.col(f"_o{j}") for j in range(len(prefer))]], ["_rule", *payload])

    keys = F.array(*[F.struct(F.lit(n).alias("_n"), F.col(f"_k{n}").alias("_key")) for n in range(len(own))])
    probes = (asked.select(who.alias("_who"), *[k.alias(f"_k{i}") for i, k in enumerate(own)]).distinct()
              .select("_who", F.inline(keys)).where(F.col("_key").isNotNull()))
    hits = probes.join(best, ["_n", "_key"], "inner")
    winner = (hits.groupBy("_who")
                  .agg(F.min(F.struct("_rule", *[F.col(c) for c in payload])).alias("_w"))
                  .select("_who",
                          F.element_at(F.array(*[F.lit(r.name) for r in rules]), F.col("_w._rule") + 1).alias(rule_col),
                          *[F.col(f"_w.{c}").alias(c) for c in payload]))
    return winner if details is None else winner.join(details, payload[0], "left")


def late_identities(records: DataFrame, record_id: str, record_day: Column, candidates: DataFrame, known_since: Column,
                    rules: Sequence[IdentityRule], prefer: Sequence[Column], payload: Sequence[str],
                    rule_col: str = "match_rule", day_col: str = "record_day") -> DataFrame:
    """Records that match a candidate now, but matched none of those known on their own day.

    ``known_since`` is the day from which a candidate can be matched, NULL for
    ever. For each (rule, key), the earliest such day is kept beside the best candidate, so
    a record is late if all of its keys were first seen after it. Returns
    ``record_id``, the record's day as ``day_col``, and ``rule_col`` and the payload, as ``resolve_identity`` gives them.
    """
    own, who = _record_keys(rules)
    numbers = [next(n for n, k in enumerate(own) if k is r.record_key) for r in rules]
    always = F.lit("0001-01-01").cast("date")
    cand_keys = F.array(*[F.struct(F.lit(i).alias("_rule"), r.candidate_key.alias("_key")) for i, r in enumerate(rules)])
    order = [f"_o{j}" for j in range(len(prefer))]
    best = (candidates.select(F.inline(cand_keys), F.coalesce(known_since, always).alias("_since"),
                              *[p.alias(o) for p, o in zip(prefer, order)], *payload)
                      .where(F.col("_key").isNotNull())
                      .groupBy("_rule", "_key").agg(F.min("_since").alias("_since"), F.min(F.struct(*order, *payload)).alias("_c")))
    keys = F.array(*[F.struct(F.lit(i).alias("_rule"), F.col(f"_k{n}").alias("_key")) for i, n in enumerate(numbers)])
    # Records with the same keys have the same matches, so each combination of keys is looked up once.
    probes = (records.select(who.alias("_who"), *[k.alias(f"_k{n}") for n, k in enumerate(own)]).distinct()
                     .select("_who", F.inline(keys)).where(F.col("_key").isNotNull()))
    matches = (probes.join(best, ["_rule", "_key"]).groupBy("_who")
                     .agg(F.min("_since").alias("_since"), F.min(F.struct("_rule", "_c")).alias("_w")))
    found = (records.where(F.coalesce(*own).isNotNull()).select(record_id, record_day.alias(day_col), who.alias("_who"))
                    .join(matches, "_who").where(F.col("_since") > F.col(day_col)))
    names = F.array(*[F.lit(r.name) for r in rules])
    return found.select(record_id, day_col, F.element_at(names, F.col("_w._rule") + 1).alias(rule_col),
                        *[F.col(f"_w._c.{c}").alias(c) for c in payload])


def _all_grams(col: str, q: int) -> str:
    """SQL: (length, gram) structs for every distinct substring of ``col`` of length 1..q."""
    parts = [f"transform(array_distinct(transform(sequence(1, greatest(length({col}) - {k} + 1, 1)), "
             f"i -> substring({col}, i, {k}))), g -> named_struct('k', {k}, 'g', g))" for k in range(1, q + 1)]
    # Strings shorter than k yield one short piece; the filter drops it.
    return f"filter(flatten(array({', '.join(parts)})), x -> length(x.g) = x.k)"


def _lead_gram(col: str, q: int) -> str:
    """SQL: (length, gram) struct of the first min(len, q) characters of ``col``."""
    return f"named_struct('k', least(length({col}), {q}), 'g', substring({col}, 1, least(length({col}), {q})))"


def _prefix_grams(col: str, q: int) -> str:
    """SQL: (length, gram) structs for the prefixes of ``col`` of length 1..q."""
    items = ", ".join(f"named_struct('k', {k}, 'g', substring({col}, 1, {k}))" for k in range(1, q + 1))
    return f"filter(array({items}), x -> length(x.g) = x.k)"


def match_labels(labels: DataFrame, label_col: str, names: DataFrame, name_col: str, name_id: str,
                 min_prefix_label: int = 3, q: int = 3) -> DataFrame:
    """Best-matching name per label.

    Compares lower-cased label L with lower-cased name N: N matches when
    L = N, L contains N, N contains L, or when L has at least
    ``min_prefix_label`` characters and N starts with L's first space-separated
    word. Matching is literal. The shortest matching name wins, then the
    lowest ``name_id``. Returns (label, name_id, name) for labels with a match.
    """
    lab = (labels.select(F.col(label_col).alias("_label")).where("_label IS NOT NULL").distinct()
                 .selectExpr("_label", "lower(_label) AS _l", "split_part(lower(_label), ' ', 1) AS _w"))
    nam = (names.select(F.col(name_id).alias("_nid"), F.col(name_col).alias("_name")).where("_name IS NOT NULL")
                .selectExpr("_nid", "_name", "lower(_name) AS _n"))

    # "L contains N": grams of L against N's leading gram.
    lab_all = lab.selectExpr("_label", f"explode({_all_grams('_l', q)}) AS _key")
    nam_lead = nam.where("length(_n) > 0").selectExpr("_nid", f"{_lead_gram('_n', q)} AS _key")
    # "N contains L": grams of N against L's leading gram.
    nam_all = nam.selectExpr("_nid", f"explode({_all_grams('_n', q)}) AS _key")
    lab_lead = lab.where("length(_l) > 0").selectExpr("_label", f"{_lead_gram('_l', q)} AS _key")
    # "N starts with L's first word": prefixes of N against the word's leading gram.
    nam_pre = nam.selectExpr("_nid", f"explode({_prefix_grams('_n', q)}) AS _key")
    lab_word = (lab.where(f"length(_l) >= {min_prefix_label} AND length(_w) > 0")
                   .selectExpr("_label", f"{_lead_gram('_w', q)} AS _key"))
    # An empty first word (label starting with a space) is a prefix of every
    # name, and an empty name is contained in every label: such labels match
    # everything, so only the single best name overall (or the best empty
    # name) can win for them. They meet through two reserved keys, (0, '')
    # and (-1, ''), in the same equi-join as the grams.
    one = F.lit(1).alias("_c")
    name_order = [F.length("_name"), F.col("_nid")]
    reserved = {k: F.struct(F.lit(k).alias("k"), F.lit("").alias("g")).alias("_key") for k in (0, -1)}
    best_any = best_per_group(nam.select(one, "*"), ["_c"], name_order, ["_nid"]).select("_nid", reserved[0])
    best_blank = (best_per_group(nam.where(F.length("_n") == 0).select(one, "*"), ["_c"], name_order, ["_nid"])
                  .select("_nid", reserved[-1]))
    lab_empty = lab.where((F.length("_l") >= min_prefix_label) & (F.length("_w") == 0)).select("_label", reserved[0])
    lab_any = lab.select("_label", reserved[-1])

    label_keys = lab_all.unionByName(lab_empty).unionByName(lab_any)
    name_keys = nam_lead.unionByName(best_any).unionByName(best_blank)
    pairs = (label_keys.join(name_keys, "_key").select("_label", "_nid")
             .unionByName(lab_lead.join(nam_all, "_key").select("_label", "_nid"))
             .unionByName(lab_word.join(nam_pre, "_key").select("_label", "_nid"))
             .distinct())
    checked = (pairs.join(lab, "_label").join(nam, "_nid")
                    .where((F.col("_l") == F.col("_n"))
                           | F.col("_l").contains(F.col("_n"))
                           | F.col("_n").contains(F.col("_l"))
                           | ((F.length("_l") >= min_prefix_label) & F.col("_n").startswith(F.col("_w")))))
    best = best_per_group(checked, ["_label"], [F.length("_name"), F.col("_nid")], ["_nid", "_name"])
    return best.select(F.col("_label").alias(label_col), F.col("_nid").alias(name_id), F.col("_name").alias(name_col))


def lookup_first(values: DataFrame, value_col: str, reference: DataFrame, ref_key: Column,
                 ref_value: Column, out_col: str) -> DataFrame:
    """Map each distinct ``value_col`` to the lowest ``ref_value`` whose ``ref_key`` equals it.

    Keys are compared after Unicode lower-casing; values without a match get no row.
    """
    ref = (reference.select(F.lower(ref_key).alias("_k"), ref_value.alias("_v"))
                    .where(F.col("_k").isNotNull() & F.col("_v").isNotNull())
                    .groupBy("_k").agg(F.min("_v").alias("_v")))
    keyed = values.select(F.col(value_col), F.lower(F.col(value_col)).alias("_k"))
    return keyed.join(ref, "_k").select(value_col, F.col("_v").alias(out_col))
