"""Deterministic train/test splits and cross-validation folds that depend only on row values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.basic import alias_columns
from creaseline.operators.ordered import with_running_sums, with_hash_blocks
from creaseline.runtime import SEED

NUM_FOLDS = 5

# Apply class weights when the win rate is more than this many percentage points from 50%.
IMBALANCE_THRESHOLD_PCT = 10


def is_train() -> Column:
    """Return a predicate matching rows in the training split."""
    return F.col("split") == "train"


def is_test() -> Column:
    """Return a predicate matching rows in the test split."""
    return F.col("split") == "test"


def with_holdout(labelled_df: DataFrame, label_col: str = "won") -> DataFrame:
    """Add `split`, holding out the last round, and a `weight` that corrects class imbalance."""
    round_counts_df = labelled_df.groupBy("round").agg(
        F.count("*").alias("n"), F.sum(label_col).alias("wins")
    )
    last_round_stats = F.max(F.struct("round", "n", "wins"))
    last_round, n_train, train_wins = round_counts_df.agg(
        last_round_stats["round"],
        F.sum("n") - last_round_stats["n"],
        F.sum("wins") - last_round_stats["wins"],
    ).first()
    is_holdout = F.col("round") == F.lit(last_round)
    weight = F.lit(1.0)
    if (
        n_train
        and abs(100 * train_wins - 50 * n_train) > IMBALANCE_THRESHOLD_PCT * n_train
    ):
        class_size = F.when(F.col(label_col) == 1, train_wins).otherwise(
            n_train - train_wins
        )
        weight = F.when(is_holdout, 1.0).otherwise(
            F.try_divide(F.lit(n_train / 2), class_size)
        )
    split = F.when(is_holdout, "test").otherwise("train")
    return labelled_df.withColumns({"split": split, "weight": weight})


def class_balance(df: DataFrame, label_col: str = "won") -> DataFrame:
    """Summarise each split's row, win and loss counts, win rate and use of class weights."""
    is_win = F.col(label_col) == 1
    return df.groupBy("split").agg(
        *alias_columns(
            n_rows=F.count("*"),
            n_wins=F.count_if(is_win),
            n_losses=F.count_if(~is_win),
            win_rate=F.avg(label_col),
            is_weighted=F.bool_or(F.col("weight") != 1),
        )
    )


def shuffle_key(key_cols: Sequence[str | Column], seed: int = SEED) -> Column:
    """Return a deterministic 64-bit hash of the key columns and the seed."""
    return F.xxhash64(F.lit(seed), *key_cols)


def with_stratified_splits(
    df: DataFrame,
    label_col: str,
    key_cols: Sequence[str],
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add an 80/20 `split` and a 1-based `fold`, both stratified by label to within one row.

    Each class is ordered by a hash of the unique key and assigned to folds round-robin. The test
    position shifts by one fold on each cycle, so that split and fold are independent.
    """
    hashed_df = with_hash_blocks(
        df.withColumn("_lot", shuffle_key(key_cols, seed)), [label_col], "_lot"
    )
    ranked_df = with_running_sums(
        hashed_df, [label_col], ["_lot", *key_cols], _turn=F.lit(1)
    )
    row_index = F.col("_turn") - 1
    is_holdout = (
        row_index + F.floor(row_index / NUM_FOLDS)
    ) % NUM_FOLDS == NUM_FOLDS - 1
    # Offset by the label so that two folds are non-empty even with only one row per class.
    fold = ((row_index + F.col(label_col)) % num_folds + 1).cast("int")
    split_df = ranked_df.withColumns(
        {"split": F.when(is_holdout, "test").otherwise("train"), "fold": fold}
    )
    return split_df.select(*dict.fromkeys([*df.columns, "split", "fold"]))


def group_fold(
    group_cols: Sequence[str], num_folds: int = NUM_FOLDS, seed: int = SEED
) -> Column:
    """Return a 1-based fold shared by all rows in a group, such as the overs of one match."""
    return (F.pmod(shuffle_key(group_cols, seed), F.lit(num_folds)) + 1).cast("int")
