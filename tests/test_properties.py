"""Property tests: Spark expressions equal plain Python definitions on random inputs."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from supportlake.functions.text import HONORIFICS, name_key
from supportlake.functions.topics import CATEGORY_RULES, TOPIC_RULES, primary_topic, topic_category

PIECES = ["kyc", "KYC", "commitment", "payment", "e-signature", "documents", "onboarding", "fund-info",
          "portal", "access", "account", "accounting", "misc", " ", ",", "x"]
TITLES = list(HONORIFICS) + ["MR", "Dr.", "prof.", "Sirius", "Ladyship", ""]


def _first(rules, text):
    if text is None:
        return "other"
    return next((label for pattern, label in rules if pattern in text), "other")


def _name_key(name):
    if name is None:
        return None
    stripped = re.sub(r"(?i)^(?:" + "|".join(HONORIFICS) + r")\.?\s+", "", name.strip(" ")).strip(" ").lower()
    return stripped or None


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=6).map("".join) | st.none(), min_size=1, max_size=40))
def test_topics_follow_their_rule_orders(spark, tags):
    df = spark.createDataFrame([(t,) for t in tags], "tags string")
    got = [tuple(r) for r in df.select(primary_topic("tags"), topic_category("tags")).collect()]
    assert got == [(_first(TOPIC_RULES, t), _first(CATEGORY_RULES, t)) for t in tags]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(TITLES), st.sampled_from(["", ".", ". ", " ", "\t", "  "]),
                          st.sampled_from(["Ann Lee", "ÉLODIE Brun", "", "drew", " x "])),
                min_size=1, max_size=30))
def test_name_key_matches_python(spark, parts):
    names = ["".join(p) for p in parts]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(name_key("n")).collect()]
    assert got == [_name_key(n) for n in names]
