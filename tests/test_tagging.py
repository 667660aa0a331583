"""Test keyword tagging against a reference that runs one regex search per trigger."""

import random
import re

import pytest

from tablewright.operators.tagging import Phrase, RuleSet, explode_tags, tag_text
from tablewright.operators.vocabulary import BROADCAST_THRESHOLD_BYTES, tag_by_terms
from tablewright.plans.postings.rules import DESCRIPTION_RULES
from tests.frames import frame, collect_tuples

# Fragments for synthetic descriptions: triggers, partial triggers, near misses, Unicode edge cases.
TEXT_FRAGMENTS = [
    *"Python sql R r&d Java JavaScript scikit learn Scikit-Learn GİT ſpark Kafka Kafka".split(),
    *"0 2 3 5 6 8 1 02 35 to year years under full part time intern ship lead mid".split(),
    *(
        "paid time off",
        "work from home",
        "0-2",
        "3 to 5",
        "6+",
        "401k",
        "é",
        "𠮷",
        "²",
        "_",
    ),
]
SEPARATORS = ["", " ", " ", " ", "-", "\n", "\xa0", ", ", "  ", "\u0301"]


def matches_whole_word(pattern, text):
    return re.search(rf"(?<!\w)(?:{pattern})(?!\w)", text, re.IGNORECASE) is not None


def expected_tags(rule_set, text):
    matched_labels = [
        label
        for label, triggers in rule_set.rules.items()
        if any(
            matches_whole_word(
                trigger.pattern if isinstance(trigger, Phrase) else re.escape(trigger),
                text,
            )
            for trigger in triggers
        )
    ]
    return (
        ", ".join(matched_labels[:1] if rule_set.first_only else matched_labels) or None
    )


def random_texts(count, length):
    rng = random.Random(7)
    return [
        "".join(
            rng.choice(TEXT_FRAGMENTS) + rng.choice(SEPARATORS)
            for _ in range(rng.randrange(length))
        )
        for _ in range(count)
    ]


def collect_tags(spark, texts, rule_sets):
    tagged_df = tag_text(
        frame(spark, "text string", [(text,) for text in texts]), "text", rule_sets
    )
    return {text: tuple(tags) for text, *tags in tagged_df.collect()}


def test_known_descriptions(spark):
    expected = {
        "Senior: sql, PYTHON. Remote, full time. 401k, dental.": (
            ("Python, SQL", "Senior", "Full-time, Remote", "Insurance, Retirement")
        ),
        "Lead who mentors junior staff": (None, "Entry", None, None),
        "PySpark, JavaScript, MySQL, GitHub, Power BI": (
            "JavaScript, MySQL",
            None,
            None,
            None,
        ),
        "R&D in machine learning for 35 years": ("R", "Mid", None, "Development"),
        "10+ years, internal contractor, 401(k), résumé": (None, None, None, None),
        "4-6 years, not remote, work from home": (None, "Senior", "Remote", "Flexible"),
        "word " * 50_000 + "Excel": ("Excel", None, None, None),
        "": (None, None, None, None),
        None: (None, None, None, None),
    }
    assert collect_tags(spark, expected, DESCRIPTION_RULES) == expected


def test_random_texts_and_year_range_variants_match_reference(spark):
    separators = ["", "-", " ", "\xa0", "--"]
    ranges = [
        f"{low}{before}{word}{after}{high}\n year{suffix}"
        for low, high in ("02", "35")
        for before in separators
        for word in ("", "to")
        for after in separators
        for suffix in ("", "s", "ly")
    ]
    texts = random_texts(4000, 12) + ranges
    expected = {
        text: tuple(
            expected_tags(rule_set, text) for rule_set in DESCRIPTION_RULES.values()
        )
        for text in texts
    }
    assert collect_tags(spark, texts, DESCRIPTION_RULES) == expected


def test_custom_rules_allow_shared_and_overlapping_triggers(spark):
    rules = RuleSet({"Data": ["data"], "Lake": ["data lake"], "Any": ["DATA", "c++"]})
    expected = {"Data Lake": ("Data, Lake, Any",), "C++!": ("Any",), "c++x": (None,)}
    assert collect_tags(spark, expected, {"tags": rules}) == expected


def test_trigger_must_begin_with_word_character():
    with pytest.raises(ValueError, match="must begin"):
        RuleSet({"Net": [".net"]}).words()


def test_explode_tags_returns_position_within_each_list(spark):
    tags_df = frame(
        spark, "id int, a string, b string", [(1, "x, y", None), (2, None, "z")]
    )
    assert sorted(collect_tuples(explode_tags(tags_df, ["id"], ["a", "b"]))) == [
        (1, "a", "x", 1),
        (1, "a", "y", 2),
        (2, "b", "z", 1),
    ]


@pytest.mark.parametrize(
    "broadcast_bytes", [BROADCAST_THRESHOLD_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_vocabulary_terms_are_matched_independently(spark, broadcast_bytes):
    terms = [
        "r",
        "R&D",
        " paid time\xa0",
        "time off",
        "time",
        "-",
        "6+",
        "\\E.*",
        "é",
        "ΟΔΟΣ",
        "",
    ]
    vocabulary = [
        *((term, f"is {term}") for term in terms * 2),
        ("r", "other"),
        ("sql", None),
    ]
    texts = [*random_texts(400, 12), "a \\e.* b", "οδοσ"]
    expected = {
        (text_id, label)
        for text_id, text in enumerate(texts)
        for term, label in vocabulary
        if term and label and matches_whole_word(re.escape(term.strip()), text)
    }
    actual = tag_by_terms(
        frame(spark, "id int, text string", enumerate([*texts, None])),
        "id",
        "text",
        frame(spark, "term string, label string", [*vocabulary, (None, "x")]),
        "term",
        "label",
        broadcast_bytes,
    )
    assert sorted(collect_tuples(actual)) == sorted(expected)


def test_every_keyword_maps_to_its_tag(spark):
    skills = """Python SQL Spark Snowflake AWS Java JavaScript Scala Tableau ETL Talend Informatica
        BigQuery PowerBI Looker Redshift DBT Airflow HIVE Azure GCP Docker Kubernetes Kafka MongoDB
        PostgreSQL MySQL Oracle Cassandra Redis Terraform Jenkins Git Linux Hadoop Pandas NumPy
        TensorFlow PyTorch Scikit-learn R SAS SPSS Excel""".split()
    levels = {
        "Entry": "entry, junior, fresher, under 1 year, 0-2 years, 0 to 2 year",
        "Mid": "mid, intermediate, 3-5 years, 3-to-5 years",
        "Senior": "senior, lead, manager, principal, staff, architect, 6+ years, 8 years",
    }
    job_types = {
        "Full-time": "full-time, full time, fulltime",
        "Part-time": "part-time, part time, parttime",
        "Contract": "contract",
        "Internship": "intern, internship",
        "Remote": "remote",
        "Hybrid": "hybrid",
    }
    benefits = {
        "Insurance": "insurance, medical, dental, vision, health",
        "Bonus": "bonus, incentive, commission",
        "Retirement": "retirement, 401k, pension",
        "Stock": "stock, equity, shares, rsu",
        "Assistance": "assistance, support, help",
        "Development": "development, training, education, learning",
        "Vacation": "vacation, pto, paid time off, leave",
        "Flexible": "flexible, work from home, wfh",
    }
    expected = {" ".join(reversed(skills)): (", ".join(skills), None, None, None)}
    for column_index, tags in enumerate(
        [dict(zip(skills, skills)), levels, job_types, benefits]
    ):
        for tag, keywords in tags.items():
            row = tuple(tag if index == column_index else None for index in range(4))
            expected |= {
                f"({keyword.swapcase()})": row for keyword in keywords.split(", ")
            }
    assert collect_tags(spark, expected, DESCRIPTION_RULES) == expected
