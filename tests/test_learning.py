"""Models must beat a naive baseline on held-out articles, without leaking future data."""

import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from presstally.learning import beats, forecasting, kinds, queries, referents, tone
from presstally.learning.short_forms import resolve_short_forms
from presstally.operators.mentions import counts_by_date
from presstally.sources.tables import TABLE_SCHEMAS, read_articles
from presstally.workspace import materialize
from tests.builders import archive, article, collect_sorted, table
from tests.comparison import assert_same_rows
from tests.plain_news import read_news

CUTOFF = queries.TRAINING_CUTOFF
TRIAL_DAYS = [CUTOFF.date() + timedelta(days=offset) for offset in range(7)]
ONE_DAY = timedelta(days=1)


@pytest.fixture(scope="module")
def counts(sample_dir):
    by_day = defaultdict(Counter)
    for item in read_news(sample_dir):
        if item.day:
            by_day[item.day].update(item.names)
    return by_day


def leaders(counts, k):
    return sorted(counts, key=lambda name: (-counts[name], name))[:k]


def test_forecast_outperforms_previous_day_baseline(spark, sample_dir, counts):
    names = leaders(
        sum((counts[day] for day in counts if day < CUTOFF.date()), Counter()), 100
    )
    result = collect_sorted(queries.forecast_name_mentions(spark, sample_dir))
    expected = [
        (day, name, counts[day][name]) for day in TRIAL_DAYS for name in sorted(names)
    ]
    assert [row[:3] for row in result] == expected
    assert min(row[3] for row in result) >= 0
    error = sum(abs(predicted - mentions) for _, _, mentions, predicted in result)
    naive_error = sum(
        abs(counts[day - ONE_DAY][name] - mentions) for day, name, mentions in expected
    )
    assert error <= 0.9 * naive_error


def test_top_ten_probabilities_outperform_constant_baseline(spark, sample_dir, counts):
    result = collect_sorted(queries.predict_top_ten(spark, sample_dir))
    assert [row[:3] for row in result] == [
        (day, name, name in leaders(counts[day], 10))
        for day in TRIAL_DAYS
        for name in sorted(leaders(counts[day - ONE_DAY], 50))
    ]
    outcomes, probabilities = np.array([row[2:] for row in result], dtype=float).T
    assert 0 <= probabilities.min() <= probabilities.max() <= 1
    assert np.mean((outcomes - probabilities) ** 2) <= 0.9 * outcomes.var()


@pytest.mark.parametrize(
    "model", [forecasting.forecast_mentions, forecasting.predict_leaders]
)
def test_predictions_do_not_leak_same_day_or_future_data(spark, sample_dir, model):
    day = date(2024, 3, 13)
    counts_df = counts_by_date(read_articles(spark, sample_dir))
    predictions = [
        [
            (row[1], row[3])
            for row in collect_sorted(model(df, CUTOFF.date()))
            if row[0] == day
        ]
        for df in (counts_df, counts_df.filter(col("day") < day))
    ]
    assert predictions[0]
    assert_same_rows(*predictions)


def test_kind_classifier_generalizes_to_unseen_names(spark, sample_dir):
    tags, seen = defaultdict(Counter), set()
    patterns = {
        "person": ("v2persons", "([^,]+)"),
        "organization": ("v2organizations", "([^,]+)"),
        "place": ("v2locations", "[^#]*#([^#]+)"),
    }
    for item in read_news(sample_dir):
        for kind, (field, pattern) in patterns.items():
            for entry in (item.row[field] or "").split(";"):
                if match := re.match(pattern, entry):
                    tags[match[1]][kind] += 1
                    seen.add(match[1] if item.row["loaded_at"] < CUTOFF else None)
    names = sorted({name for item in read_news(sample_dir) for name in item.names})

    result = collect_sorted(queries.classify_name_kind(spark, sample_dir))
    assert [row[:3] for row in result] == [
        (name, leaders(tags[name], 1)[0] if tags[name] else None, name not in seen)
        for name in names
    ]
    assert {row[3] for row in result} == set(kinds.KINDS)
    holdout = [
        (tag, predicted) for _, tag, held_out, predicted in result if held_out and tag
    ]
    baseline_errors = len(holdout) - max(Counter(tag for tag, _ in holdout).values())
    assert sum(tag != predicted for tag, predicted in holdout) <= baseline_errors / 4


def test_untagged_names_are_ranked_under_their_predicted_kind(spark):
    rows = [
        article(
            f"{word} Bank",
            v2persons=f"Jo {word}son,1",
            v2organizations=f"{word} Bank,1",
            v2locations=f"1#Lake {word}#XA;1#West Bank#XB",
        )
        for word in ("Orn", "Vel", "Tam")
    ]
    articles = archive(
        spark, [*rows, article("Al Newson", "New Bank", "New Bank", "West Bank")]
    )
    classified = kinds.classify_names(articles, datetime.max)
    ranked = kinds.rank_by_kind(counts_by_date(articles), classified, k=1)
    assert collect_sorted(ranked, "kind", "name", "predicted", "mentions") == [
        ("organization", "New Bank", True, 2),
        ("person", "Al Newson", True, 1),
        ("place", "West Bank", False, 1),
    ]


def test_kind_labels_are_correct_when_a_class_is_missing_from_training(spark):
    row = article(
        "Al Orson", "Lake New", v2persons="Jo Orson,1", v2locations="1#Lake Orn#XA"
    )
    classified = kinds.classify_names(archive(spark, [row]), datetime.max)
    expected = [("Al Orson", "person"), ("Lake New", "place")]
    assert collect_sorted(classified, "name", "predicted_kind") == expected


def test_tone_model_outperforms_mean_baseline(spark, sample_dir):
    tones = {True: [], False: []}
    for item in read_news(sample_dir):
        if match := re.match(r"(-?[0-9]+(\.[0-9]+)?)(,|$)", item.row["v2tone"] or ""):
            tones[item.row["loaded_at"] < CUTOFF].append(float(match[1]))
    result = collect_sorted(
        queries.predict_article_tone(spark, sample_dir), "tone", "predicted_tone"
    )
    actual, predicted = np.array(result).T
    assert list(actual) == sorted(tones[False])
    baseline_error = np.linalg.norm(actual - np.mean(tones[True]))
    assert np.linalg.norm(actual - predicted) <= 0.8 * baseline_error


def test_tone_prediction_stays_in_range_with_malformed_training_values(spark):
    rows = [
        article("Ada", v2tone="9" * 400),
        article("Bo", v2tone="-1"),
        article(v2tone="NaN"),
    ]
    rows += [article(day=12, v2tone="0", allnames=None)]
    [(predicted,)] = collect_sorted(
        tone.predict_tone(archive(spark, rows), CUTOFF), "predicted_tone"
    )
    assert abs(predicted) <= tone.MAX_TONE


def test_beat_clusters_explain_theme_profile_variance(spark, sample_dir):
    row_counts = Counter()
    theme_counts = defaultdict(Counter)
    for item in read_news(sample_dir):
        for name in set(item.names) if item.themes else ():
            row_counts[name] += 1
            theme_counts[name].update(item.themes)
    result = collect_sorted(queries.cluster_names_by_theme(spark, sample_dir))
    assert [row[:2] for row in result] == sorted(
        row for row in row_counts.items() if row[1] >= 10
    )

    themes = sorted(set().union(*theme_counts.values()))
    profiles = np.array(
        [[theme_counts[name][theme] for theme in themes] for name, _, _ in result],
        float,
    )
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)
    labels = np.array([row[2] for row in result])
    assert set(labels) == set(range(12))
    within_var = sum(
        profiles[labels == n].var(axis=0).sum() * np.mean(labels == n)
        for n in range(12)
    )
    assert within_var <= 0.55 * profiles.var(axis=0).sum()


def test_thousands_of_themes_get_unique_feature_indices(spark):
    themes_by_name = {
        f"{group} {member}": [
            *(f"G{group}_{n}" for n in range(100)),
            f"OWN{group}_{member}",
        ]
        + [f"PAIR{group}_{member // 2}_{n}" for n in range(40)]
        for group in range(12)
        for member in range(4)
    }
    rows = [
        article(name, themes=";".join(themes))
        for name, themes in themes_by_name.items()
    ]
    result = beats.cluster_beats(archive(spark, rows), min_rows=1)
    feature_indices = dict(result.axes.collect())
    assert sorted(feature_indices.values()) == list(range(12 * 184))
    beat_by_name = dict(collect_sorted(result.names, "name", "beat"))
    profiles = np.zeros((len(themes_by_name), len(feature_indices)))
    for profile, themes in zip(profiles, themes_by_name.values()):
        profile[[feature_indices[theme] for theme in themes]] = 1
    labels = np.array([beat_by_name[name] for name in themes_by_name])
    within_var = sum(
        profiles[labels == n].var(axis=0).sum() * np.mean(labels == n)
        for n in {*labels}
    )
    assert within_var <= 0.65 * profiles.var(axis=0).sum()


@pytest.mark.parametrize("profiles", [1, 3, 11])
def test_one_cluster_per_profile_when_fewer_profiles_than_beats(spark, profiles):
    theme_lists = [
        ";".join(f"T{index}_{n}" for n in range(60)) for index in range(profiles)
    ]
    rows = [
        article(f"{n} one", f"{n} two", themes=themes)
        for n, themes in enumerate(theme_lists)
    ]
    result = collect_sorted(beats.cluster_beats(archive(spark, rows * 10)).names)
    assert len(result) == 2 * profiles
    assert len({(name.split()[0], beat) for name, _, beat in result}) == profiles
    assert {beat for *_, beat in result} == set(range(profiles))


def test_models_handle_empty_training_data(spark):
    articles = archive(spark, [article("Ada", day=12, v2tone="2.5,0", themes="LAW")])
    cutoff = datetime(2024, 3, 11)
    assert collect_sorted(
        tone.predict_tone(articles, cutoff), "tone", "predicted_tone"
    ) == [(2.5, 0)]
    assert collect_sorted(kinds.classify_names(articles, cutoff)) == [
        ("Ada", None, True, "person")
    ]
    assert beats.cluster_beats(articles).names.count() == 0
    assert (
        forecasting.forecast_mentions(counts_by_date(articles), cutoff.date()).count()
        == 0
    )
    probabilities = forecasting.predict_leaders(counts_by_date(articles), cutoff.date())
    assert collect_sorted(probabilities) == [(date(2024, 3, 13), "Ada", False, 0.2)]


def neighbour_rows(neighbours):
    return [
        (name, neighbour, cosine, rank)
        for name, neighbour_names, cosines in neighbours.collect()
        for rank, (neighbour, cosine) in enumerate(
            zip(neighbour_names, cosines, strict=True), 1
        )
    ]


def test_top_names_per_kind_are_ranked_by_actual_mentions(spark, sample_dir):
    ranking = queries.daily_top_names_by_kind(spark, sample_dir)
    result = collect_sorted(ranking, "day", "kind", "rnk", "name")
    mentions = defaultdict(Counter)
    for item in read_news(sample_dir):
        mentions[item.day_key].update(item.names)
    groups = defaultdict(list)
    for day, kind, rank, name in result:
        groups[day, kind].append((-mentions[day][name], name))
        assert rank == len(groups[day, kind]) <= 10
    assert all(ranked == sorted(ranked) for ranked in groups.values())
    ranked_keys = {(day, name) for day, _, _, name in result}
    assert len(ranked_keys) == len(result) and {kind for _, kind in groups} == set(
        kinds.KINDS
    )
    assert {
        (day, name) for day in mentions for name in leaders(mentions[day], 10)
    } <= ranked_keys


def test_short_forms_ignore_cyclic_or_deleted_aliases_and_bare_prefixes(spark):
    aliases = [("Ring One", "Ring Two"), ("Ring Two", "Ring One")]
    aliases += [("Ada Orn", "Bo Vel"), ("Ada Orn", None)]
    aliases += [("B Vel", "Bo Vel"), ("B Vel", None), ("B Vel", "Bea Vel")]
    aliases += [("Cy Tam", "Bo Vel"), ("Cy Tam", "Cyrus Tam")]
    aliases += [("J Marsh", "Jo Marsh"), ("J Marsh", "Jim Marsh")]
    changelog = [(alias_id, *alias) for alias_id, alias in enumerate(aliases)]
    alias_edits = table(spark, TABLE_SCHEMAS["name_aliases"], changelog)
    name_lists = [
        ["Ring One", "Ring Two"],
        ["Ada Orn", "B Vel", "Cy Tam", "Bo Vel"],
        ["J Marsh", "Jo Marsh"],
        ["J Marsh"],
        ["Acme Inc."],
        ["Acme Incubator"],
    ]
    rows = [
        (index, "LAW", name) for index, names in enumerate(name_lists) for name in names
    ]
    mentions = materialize(
        table(spark, "article long, field string, written_name string", rows)
    )
    resolved = collect_sorted(
        resolve_short_forms(mentions, alias_edits), "written_name", "name", "basis"
    )
    assert len(resolved) == len(rows)
    assert [row for row in resolved if row[0] != row[1]] == [
        ("B Vel", "Bea Vel", "alias"),
        ("Cy Tam", "Cyrus Tam", "alias"),
        ("J Marsh", "Jim Marsh", "alias"),
        ("J Marsh", "Jo Marsh", "article"),
    ]


def test_disambiguation_preserves_mention_counts_and_ignores_alias_cycles(
    spark, sample_dir
):
    resolved = queries.disambiguate_names(spark, sample_dir).collect()
    spelling_counts = Counter()
    totals = Counter()
    spellings = defaultdict(set)
    for row in resolved:
        spelling_counts[row.written_name] += row.mentions
        totals[row.name, row.sense] += row.mentions
        spellings[row.name, row.sense].add(row.written_name)
    news = read_news(sample_dir)
    assert spelling_counts == Counter(name for item in news for name in item.names)
    assert all(row.referent_mentions == totals[row.name, row.sense] for row in resolved)
    assert {"article", "alias", "written"} <= {row.basis for row in resolved}

    changelog = (
        pq.read_table(f"{sample_dir}/name_aliases.parquet")
        .sort_by("alias_id")
        .to_pylist()
    )
    aliases = {edit["alias_name"]: edit["target_name"] for edit in changelog}
    cyclic_names = {
        name
        for name, target in aliases.items()
        if aliases.get(target) == name != target
    }
    cyclic_rows = [row for row in resolved if row.written_name in cyclic_names]
    assert cyclic_rows and all(row.name == row.written_name for row in cyclic_rows)

    by_day = Counter((item.day_key, name) for item in news for name in item.names)
    daily = queries.daily_top_referents(spark, sample_dir).collect()
    assert {row.day for row in daily if row.rnk == 1} == {day for day, _ in by_day}
    for row in daily:
        referent = row.name, row.sense
        upper_bound = sum(by_day[row.day, spelling] for spelling in spellings[referent])
        is_shared = (
            sum(spelling_counts[spelling] for spelling in spellings[referent])
            > totals[referent]
        )
        assert row.mentions == upper_bound or (is_shared and row.mentions < upper_bound)


def test_disambiguates_shared_names_and_resolves_short_forms(spark):
    topics = ["LAW", "SPORT", "TRADE", "FARM", "STAGE", "RAIL"]
    rows = [
        article(
            f"{topic} regular",
            f"{topic} extra {index}",
            "Everywhere",
            themes=f"{topic};",
        )
        for topic in topics
        for index in range(40)
    ]
    for topic, institute, size in (
        ("LAW", "Orn Institute", 14),
        ("SPORT", "Vel Institute", 12),
    ):
        rows += [
            article("Jo Marsh", institute, f"{topic} {n}", themes=topic)
            for n in range(size)
        ]
    rows += [
        article("The Institu.", themes="SPORT"),
        article("The Institu.", "Orn Institute", themes="SPORT"),
        article("The Institu."),
        article("Acme Institu.", "Orn Institute", themes="LAW"),
        article("Marsh", "Jo Marsh", themes="SPORT"),
        article("Marsh", themes="FARM"),
        article("J Marsh", themes=None, pubdate=None),
    ]
    aliases = [
        ("J Marsh", "Jo Marsh"),
        *((f"The Bank {n}", f"Bank {n}") for n in range(3)),
    ]
    changelog = [(alias_id, *alias) for alias_id, alias in enumerate(aliases)]
    alias_edits = table(spark, TABLE_SCHEMAS["name_aliases"], changelog)

    resolved = referents.resolve_mentions(archive(spark, rows), alias_edits)
    ranked = referents.rank_referents(resolved)
    result = collect_sorted(
        ranked, "written_name", "name", "sense", "basis", "mentions"
    )
    assert sum(row[-1] for row in result) == sum(
        row["allnames"].count(",") for row in rows
    )
    assert [row for row in result if row[0] != row[1] or row[2]] == [
        ("J Marsh", "Jo Marsh", "LAW", "alias", 1),
        ("Jo Marsh", "Jo Marsh", "LAW", "written", 14),
        ("Jo Marsh", "Jo Marsh", "SPORT", "written", 13),
        ("Marsh", "Jo Marsh", "SPORT", "article", 1),
        ("The Institu.", "Orn Institute", None, "article", 1),
        ("The Institu.", "Orn Institute", None, "frequency", 1),
        ("The Institu.", "Vel Institute", None, "field", 1),
    ]
    assert collect_sorted(ranked.filter("rnk = 1"), "name", "referent_mentions") == [
        ("Everywhere", 240)
    ]
    daily = referents.rank_daily_referents(resolved).filter("name = 'Jo Marsh'")
    assert collect_sorted(daily, "day", "sense", "mentions") == [
        (None, "LAW", 1),
        ("20240301", "LAW", 14),
        ("20240301", "SPORT", 14),
    ]


def test_mentions_can_be_resolved_without_grouping_by_day(spark):
    rows = [article("Jo Marsh", "Marsh", day=day, themes="COURT;") for day in (1, 2, 3)]
    rows.append(article("Marsh", day=4, themes="COURT;"))
    alias_edits = table(spark, TABLE_SCHEMAS["name_aliases"], [])
    resolved = referents.resolve_mentions(archive(spark, rows), alias_edits, group=())
    assert collect_sorted(resolved, "written_name", "name", "basis", "mentions") == [
        ("Jo Marsh", "Jo Marsh", "written", 3),
        ("Marsh", "Jo Marsh", "article", 3),
        ("Marsh", "Marsh", "written", 1),
    ]
