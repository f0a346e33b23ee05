"""Screen a feature dictionary for constant, leaking, drifting and redundant features before fitting any model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thresher.functions.values import column
from thresher.operators.correlation import prune_correlated
from thresher.operators.dictionary import Features
from thresher.operators.labels import Label
from thresher.operators.prepare import apply_dictionary
from thresher.operators.profiling import compute_feature_drift
from thresher.operators.screening import detect_target_leakage
from thresher.operators.small import create_small_df
from thresher.sources.lists import write_dictionary

VERDICT_SCHEMA = "feature string, verdict string, impurity_removed double, psi double, replaced_by string, lines_changed bigint"


def screen_dictionary(
    train: DataFrame,
    valid: DataFrame,
    dictionary: DataFrame,
    label: Label,
    path: str,
    max_psi: float = 0.25,
) -> DataFrame:
    """Return a ``verdict`` per enabled feature, and write the dictionary to ``path`` with rejected features disabled.

    The verdict is the first of ``constant``, ``leak``, ``drift`` and ``redundant`` that applies, or ``kept`` otherwise.
    Only features that pass the first three checks are tested for redundancy, so a rejected feature never replaces one
    it is correlated with.
    """
    train, valid, features, _ = apply_dictionary(train, valid, dictionary, label.target)
    candidates = train.select(*map(column, [label.target, *features.names]))
    leakage = {
        row.column_name: row
        for row in detect_target_leakage(candidates, label).collect()
    }
    psi = {
        row.feature: row.psi
        for row in compute_feature_drift(train, valid, features).collect()
    }
    non_constant = _find_non_constant_features(label.rows(train), features)

    def get_rejection_reason(name: str) -> str | None:
        checks = {
            "constant": name not in non_constant,
            "leak": leakage[name].leaks,
            "drift": round(psi[name], 9) > max_psi,
        }
        return next((verdict for verdict, failed in checks.items() if failed), None)

    eligible = [name for name in features.numerical if not get_rejection_reason(name)]
    replacements = {
        row.feature: row.replaced_by
        for row in prune_correlated(train, eligible, label).collect()
    }
    verdicts = {
        name: get_rejection_reason(name)
        or ("redundant" if replacements.get(name) else "kept")
        for name in features.names
    }
    lines_changed = write_dictionary(
        dictionary, path, switch_off=lambda name: verdicts.get(name, "kept") != "kept"
    )
    records = (
        {
            "feature": name,
            "verdict": verdict,
            "impurity_removed": leakage[name].explained,
            "psi": psi[name],
            "replaced_by": replacements.get(name),
            "lines_changed": lines_changed[name],
        }
        for name, verdict in verdicts.items()
    )
    return create_small_df(train.sparkSession, records, VERDICT_SCHEMA)


def _find_non_constant_features(df: DataFrame, features: Features) -> set[str]:
    """Return the features with more than one distinct value, counting null as a value."""
    hashes = F.array(*(F.xxhash64(column(name)) for name in features.names)).cast(
        "array<bigint>"
    )
    hash_ranges = (
        df.select(F.posexplode(hashes))
        .groupBy("pos")
        .agg(F.min("col"), F.max("col"))
        .collect()
    )
    return {
        features.names[pos]
        for pos, min_hash, max_hash in hash_ranges
        if min_hash != max_hash
    }
