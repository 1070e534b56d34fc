"""Gates: tag every row of a frame with an outcome under one rule.

A gate is a pure DataFrame -> DataFrame step, kept apart from storage: it may
rewrite the tested column first (a repair), then labels each row.  The four
jobs of the flow are four configurations of the same gate.  ``classify_chain``
folds all four into one projection, giving every row its final zone without any
intermediate storage, shuffle or join.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.functions import rules
from tollgate.session import computed_once
from tollgate.schema import DATE_COLUMN, TYPE_COLUMN

ACCEPTED, REJECTED, UNKNOWN, MALFORMED = "accepted", "rejected", "unknown", "malformed"


@dataclass(frozen=True)
class Gate:
    """One rule over one column, with the labels of its outcomes.

    ``null_outcome`` labels rows whose tested column is NULL; when it is None such
    rows take the failing label, as a count derived by subtraction would.
    """

    job: str
    column: str
    passes: Callable[[Column], Column]
    accepted: str = ACCEPTED
    rejected: str = REJECTED
    repair: Callable[[Column], Column] | None = None
    null_outcome: str | None = UNKNOWN

    @property
    def outcomes(self) -> list[str]:
        labels = [self.accepted, self.rejected]
        if self.null_outcome:
            labels.append(self.null_outcome)
        return labels

    def outcome(self, tested: Column) -> Column:
        """The label of a value that has been through the repair, if any."""
        judged = F.when(self.passes(tested), self.accepted).otherwise(self.rejected)
        return F.when(tested.isNull(), self.null_outcome).otherwise(judged) if self.null_outcome else judged

    def tag(self, df: DataFrame, outcome_col: str = "outcome") -> DataFrame:
        """Apply the repair, if any, and add the outcome column.

        Rows flagged ``malformed`` by the landing parser keep that outcome.
        """
        if self.repair is not None:
            df = df.withColumn(self.column, self.repair(F.col(self.column)))
        outcome = self.outcome(F.col(self.column))
        if "malformed" in df.columns:
            outcome = F.when(F.col("malformed"), MALFORMED).otherwise(outcome)
        return df.withColumn(outcome_col, outcome)


DATE_GATE = Gate("date_gate", DATE_COLUMN, rules.date_ok)
DATE_REPAIR = Gate(
    "date_repair", DATE_COLUMN, rules.date_ok, "repaired", "dead", repair=rules.date_rewrite, null_outcome=None
)
TYPE_GATE = Gate("type_gate", TYPE_COLUMN, lambda c: ~rules.type_bad(c))
TYPE_RECOVERY = Gate("type_recovery", TYPE_COLUMN, rules.type_recover, "recovered", "unrecovered", null_outcome=None)


def classify_chain(df: DataFrame) -> DataFrame:
    """Run the four gates over every row in one projection.

    Adds ``date_gate``, ``date_repair``, ``type_gate``, ``type_recovery`` (each NULL
    where the row never reaches that job), ``final_zone``, ``date_repaired`` and
    ``type_recovered``, and replaces ``publicationDate`` by the value the zones
    store: rewritten for every row the repair saw.
    """
    pd = F.col(DATE_COLUMN)
    typ = F.col(TYPE_COLUMN)
    malformed = F.col("malformed") if "malformed" in df.columns else F.lit(False)
    date_gate = F.when(malformed, MALFORMED).otherwise(DATE_GATE.outcome(pd))
    tagged = df.withColumn("date_gate", date_gate)
    g = F.col("date_gate")
    # Only rejected dates reach the repair, so only they are rewritten.
    tagged = tagged.withColumn("_rewritten", F.when(g == REJECTED, DATE_REPAIR.repair(pd)))
    date_repair = F.when(g == REJECTED, DATE_REPAIR.outcome(F.col("_rewritten")))
    tagged = tagged.withColumn("date_repair", date_repair)
    in_raw = (g == ACCEPTED) | (F.col("date_repair") == "repaired")
    type_gate = F.when(in_raw, TYPE_GATE.outcome(typ))
    tagged = tagged.withColumn("type_gate", type_gate)
    t = F.col("type_gate")
    type_recovery = F.when(t == REJECTED, TYPE_RECOVERY.outcome(typ))
    tagged = tagged.withColumn("type_recovery", type_recovery)
    final_zone = (
        F.when(g == MALFORMED, "malformed")
        .when(g == UNKNOWN, "date_unknown")
        .when(F.col("date_repair") == "dead", "date_dead_letter")
        .when(t == UNKNOWN, "type_unknown")
        .when(t == ACCEPTED, "master")
        .when(F.col("type_recovery") == "recovered", "master")
        .otherwise("type_dead_letter")
    )
    return computed_once(
        tagged.withColumn("final_zone", final_zone)
        .withColumn(DATE_COLUMN, F.when(g == REJECTED, F.col("_rewritten")).otherwise(pd))
        .withColumn("date_repaired", F.coalesce(F.col("date_repair") == "repaired", F.lit(False)))
        .withColumn("type_recovered", F.coalesce(F.col("type_recovery") == "recovered", F.lit(False)))
        .drop("_rewritten")
    )
