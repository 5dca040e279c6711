"""Record linkage: patients who have two accounts, although names are misspelt and numbers change.

Two accounts may be one person's if they agree in name and phone, or in one of
these and in age, doctor and medical history.  Each such agreement is a key, so
that candidates meet in an equality join and never by comparing everybody.

How much an agreement says depends on how common the values are: many patients of
one doctor have no history, and some names are frequent.  The number of accounts
expected to agree as much by chance comes from the frequencies of the values.
Accounts for which it exceeds one form no pairs, so common values cost nothing.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from pulselake.session import checkpoint_dir

PHONE_DIGITS = 10
MAX_CHANCE_MATCHES = 1.0


def _words(name: str) -> list[str]:
    """A name's words in lower case without accents, in sorted order."""
    plain = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c))
    return sorted("".join(c if c.isalnum() else " " for c in plain.casefold()).split())


@F.arrow_udf(StringType())
def plain_name(names: pa.Array) -> pa.Array:
    return pa.array([" ".join(_words(name)) or None if name else None for name in names.to_pylist()], pa.string())


@F.arrow_udf(ArrayType(StringType()))
def name_variants(names: pa.Array) -> pa.Array:
    """A plain name as it is, and with one letter left out of one word; the other words come first.

    Names that differ by one wrong, missing, extra or exchanged letter have a variant in common.
    """
    def variants(name: str | None) -> list[str] | None:
        if name is None:
            return None
        words, found = name.split(), set()
        for at, word in enumerate(words):
            rest = " ".join(words[:at] + words[at + 1:])
            found |= {f"{rest}|{word[:i]}{word[i + 1:]}" for i in range(len(word))} | {f"{rest}|{word}"}
        return sorted(found)

    return pa.array([variants(name) for name in names.to_pylist()], pa.list_(pa.string()))


def _accounts(users: DataFrame) -> DataFrame:
    """Comparable values of each account, with the number of accounts that share each of them (``n_<value>``)."""
    checkpoint_dir(users.sparkSession)
    digits = F.regexp_replace("user_phone", "[^0-9]", "")
    accounts = users.where(F.col("user_id").isNotNull()).select(
        "user_id", plain_name("user_name").alias("name"),
        F.when(F.length(digits) > 0, F.right(digits, F.lit(PHONE_DIGITS))).alias("phone"),
        F.coalesce("user_age", F.lit(-1)).alias("age"), F.coalesce("doctor_id", F.lit("")).alias("doctor"),
        F.xxhash64(F.lower(F.trim(F.coalesce("medical_history", F.lit(""))))).alias("history")).distinct().checkpoint()
    counted = accounts
    for value in ("name", "phone", "age", "doctor", "history"):
        sizes = accounts.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias(f"n_{value}"))
        counted = counted.join(sizes, value, "left")
    return counted.withColumn("n", accounts.agg(F.count(F.lit(1))).scalar())


def duplicate_patient_accounts(users: DataFrame) -> DataFrame:
    """Pairs of accounts judged to be one person: ``first_id``, ``second_id`` and ``score``.

    Ages may differ by one year.  Accounts with different names are never paired; a missing name
    differs from none.  The score is 1 / (1 + accounts expected to agree as much by chance).
    """
    share = lambda value: F.col(f"n_{value}") / F.col("n")
    # An age agrees with three ages.
    details = F.least(3 * share("age"), F.lit(1.0)) * share("doctor") * share("history")
    # Ages that differ by at most one have one of these two halves in common.
    halves = F.array_distinct(F.array(F.floor(F.col("age") / 2), F.floor((F.col("age") + 1) / 2)))

    def keys(kind: str, names: Column, ages: Column, *values: str) -> Column:
        return F.flatten(F.transform(names, lambda name: F.transform(
            ages, lambda age: F.xxhash64(F.lit(kind), name, age, *values))))

    any_age, no_name = F.array(F.lit(0).cast("bigint")), F.array(F.lit(""))
    rules = [("name and phone", F.col("n_name") * share("phone"), keys("np", F.col("variants"), any_age, "phone")),
             ("name and details", F.col("n_name") * details, keys("nd", F.col("variants"), halves, "doctor", "history")),
             ("phone and details", F.col("n_phone") * details, keys("pd", no_name, halves, "phone", "doctor", "history"))]
    # The chance is null, and the rule void, where the account lacks the name or phone.
    found = F.array(*[F.struct(F.lit(rule).alias("rule"), chance.alias("chance"),
                               F.when(chance <= MAX_CHANCE_MATCHES, hashes).alias("keys")) for rule, chance, hashes in rules])
    keyed = (_accounts(users).withColumn("variants", name_variants("name"))
             .select("user_id", "name", "age", F.explode(found).alias("found"))
             .select("user_id", "name", "age", "found.rule", "found.chance", F.explode("found.keys").alias("key")))
    first, second = keyed.alias("a"), keyed.alias("b")
    agree = (F.col("a.key") == F.col("b.key")) & (F.col("a.rule") == F.col("b.rule")) & (F.col("a.user_id") < F.col("b.user_id"))
    nameless = F.col("a.name").isNull() | F.col("b.name").isNull()
    pairs = first.join(second, agree).where(
        (F.abs(F.col("a.age") - F.col("b.age")) <= 1) & ((F.col("a.rule") != "phone and details") | nameless))
    return (pairs.groupBy(F.col("a.user_id").alias("first_id"), F.col("b.user_id").alias("second_id"))
            .agg((1 / (1 + F.min(F.greatest("a.chance", "b.chance")))).alias("score")))
