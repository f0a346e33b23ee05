import pytest
from pyspark.sql import functions as F

from tests.planted import DICTIONARY_SCHEMA
from tests.support import assert_same_rows, pairwise_auc
from thresher.functions.variables import PROBE_VARIABLE
from thresher.operators import prepare, vectors
from thresher.operators.dictionary import Features, get_enabled_features
from thresher.operators.labels import Label, encode_label, infer_label
from thresher.operators.rankings import collect_ranked_features
from thresher.operators.vectors import SlotLayout
from thresher.queries import preparation, profiles
from thresher.settings import ProbeSettings


def make_dictionary(spark, **feature_types):
    rows = [
        (line_no, name, True, feature_type, None)
        for line_no, (name, feature_type) in enumerate(feature_types.items())
    ]
    return spark.createDataFrame(rows, DICTIONARY_SCHEMA)


def test_apply_dictionary_casts_features_and_preserves_other_columns(spark):
    train = spark.createDataFrame(
        [(1, " 2 ", 7, "007", 0)], ["ID", "Usage.Total", "Zone", "Note", "Y"]
    )
    valid = spark.createDataFrame([(2, "1,5", 1)], ["id", "usage.total", "y"])
    dictionary = make_dictionary(
        spark, **{"USAGE.total": "Numerical", "zone": "Categorical", "y": "Numerical"}
    )
    prepared = prepare.apply_dictionary(train, valid, dictionary, "Y")
    assert prepared.ignored == ["id", "note", "y"]
    assert prepared.train.first().asDict() == {
        "id": 1,
        "usage.total": 2.0,
        "zone": "7",
        "note": "007",
        "y": 0,
    }
    assert prepared.valid.first().asDict() == {
        "id": 2,
        "usage.total": None,
        "y": 1,
        "zone": None,
    }


def test_rejects_case_insensitive_duplicate_column_names(spark):
    with pytest.raises(ValueError, match="spend"):
        prepare.normalize_columns(spark.sql("SELECT 1 AS Spend, 2 AS SPEND"))


@pytest.mark.parametrize(
    ("values", "classes"),
    [
        (["yes", "yes", "no", None], ("no", "yes")),
        (["9", "10", "10"], (9, 10)),
        (["1", "1", None], None),
        (["0", "1", "2"], None),
    ],
)
def test_infer_label_requires_two_classes_and_treats_larger_as_positive(
    spark, values, classes
):
    train = spark.createDataFrame([(value,) for value in values], "y string")
    assert infer_label(train, "y") == (classes and Label("y", *classes))


def test_encode_label_drops_rows_without_valid_label(spark):
    df = spark.createDataFrame([("yes",), ("no",), ("maybe",), (None,)], "y string")
    assert_same_rows(
        encode_label(df, Label("y", "no", "yes")).collect(), [("yes", 1.0), ("no", 0.0)]
    )


@pytest.mark.parametrize(
    ("probe", "auc"),
    [
        (ProbeSettings(key=("id",)), 0.5),
        (ProbeSettings(), 0.5),
        (ProbeSettings(row_number=True), 1.0),
    ],
)
def test_only_row_number_probe_predicts_sorted_label(spark, probe, auc):
    df = spark.range(4000).withColumn("y", (F.col("id") >= 3000).cast("int"))
    rows = prepare.with_probe(df, probe).collect()
    assert pairwise_auc(
        [row.y for row in rows], [row[PROBE_VARIABLE] for row in rows]
    ) == pytest.approx(auc, abs=0.04)
    assert len({row[PROBE_VARIABLE] for row in rows}) == 4000
    assert prepare.with_probe(df, probe).collect() == rows


def test_keyed_probe_is_independent_of_partitioning_and_enabled_in_dictionary_copy(
    spark,
):
    df = spark.range(100)
    dictionary = make_dictionary(spark, id="Categorical")
    probed = prepare.add_probe(
        df, df.repartition(7), dictionary, ProbeSettings(key=("id",))
    )
    assert sorted(probed.train.collect()) == sorted(probed.valid.collect())
    assert probed.dictionary.exceptAll(dictionary).collect() == [
        (1, PROBE_VARIABLE, True, "Numerical", -987654321.0)
    ]
    assert get_enabled_features(
        probed.dictionary, probed.train.columns, "y"
    ) == Features((PROBE_VARIABLE,), ("id",))


def test_ranking_resolves_levels_to_features_and_logs_unknown_names(spark, caplog):
    names = [
        "SPEND",
        "plan_type.gold",
        "retired",
        "x_segment=b",
        None,
        "y",
        "plan_type",
        "spend",
    ]
    ranking = spark.createDataFrame(
        list(enumerate(names))[::-1], "line_no bigint, feature string"
    )
    dictionary = make_dictionary(
        spark, segment="Categorical", plan_type="Categorical", plan="Categorical"
    )
    columns = ["spend", "segment", "plan_type", "plan", "y"]
    assert collect_ranked_features(ranking, dictionary, columns, "y") == [
        "spend",
        "plan",
        "segment",
        "plan_type",
    ]
    assert "['retired', 'y']" in caplog.text


@pytest.mark.parametrize("level_bytes", [1000, 0])
def test_assembled_vectors_decode_to_source_rows(spark, monkeypatch, level_bytes):
    monkeypatch.setattr(vectors, "LEVEL_BYTES_IN_MEMORY", level_bytes)
    schema = "fee double, plan string, y int"
    train = spark.createDataFrame(
        [(0.0, "a", 0), (None, "", 1), (2.5, None, 1), (9.0, "unlabelled", None)],
        schema,
    )
    valid = spark.createDataFrame([(float("nan"), "new", 0), (1.0, "a", 1)], schema)
    layout = SlotLayout(train, Features.of(["fee"], ["plan"]), Label("y"))
    slots = {
        row.slot: row.level if row.kind == "level" else row.kind
        for row in layout.slots.collect()
    }
    assert sorted(slots) == list(range(layout.size)) == [0, 1, 2, 3]

    def assemble_and_decode(df):
        rows = layout.assemble(df).collect()
        return [
            (label, dict(zip(map(slots.get, vector.indices), vector.values)))
            for label, vector in rows
        ]

    assert assemble_and_decode(train) == [
        (0, {"number": 0, "a": 1}),
        (1, {"": 1}),
        (1, {"number": 2.5, "other": 1}),
    ]
    assert assemble_and_decode(valid) == [(0, {"other": 1}), (1, {"number": 1, "a": 1})]


def test_slot_usage_matches_profiles_of_labelled_rows(spark, awkward_dir, tmp_path):
    for name in ("churn_train", "churn_valid", "feature_dictionary"):
        df = spark.read.parquet(f"{awkward_dir}/{name}.parquet")
        (df.filter("churn IN (0, 1)") if "churn" in name else df).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    expected = {}
    for row in profiles.numeric_profile(spark, tmp_path).collect():
        expected.setdefault((row.feature, "number", ""), [0, 0])[
            row.split == "valid"
        ] = row.filled
    for row in profiles.level_profile(spark, tmp_path).collect():
        other_counts = expected.setdefault((row.feature, "other", ""), [0, 0])
        is_known = row.train_rows and not row.is_missing
        counts = (
            expected.setdefault((row.feature, "level", row.level), [0, 0])
            if is_known
            else other_counts
        )
        counts[:] = counts[0] + row.train_rows, counts[1] + row.valid_rows

    usage = preparation.assemble_features(spark, awkward_dir).collect()
    assert {row[:3]: [row.train_rows, row.valid_rows] for row in usage} == expected
    assert sorted(row.slot for row in usage) == list(range(len(expected)))


@pytest.mark.parametrize(
    ("job", "added", "others"),
    [
        (preparation.apply_dictionary, [], {"ignored_columns.csv"}),
        (preparation.encode_label, ["label"], set()),
        (preparation.add_probe, [PROBE_VARIABLE], {"dictionary"}),
    ],
)
def test_prepared_tables_are_written_with_all_columns(
    spark, awkward_dir, tmp_path, job, added, others
):
    job(spark, awkward_dir, str(tmp_path))
    markers = {f".{path.name}.thresher" for path in tmp_path.iterdir() if path.is_dir()}
    assert {path.name for path in tmp_path.iterdir()} == {
        "train",
        "valid",
    } | others | markers
    source_df = spark.read.parquet(f"{awkward_dir}/churn_train.parquet")
    assert (
        spark.read.parquet(str(tmp_path / "train")).columns == source_df.columns + added
    )
