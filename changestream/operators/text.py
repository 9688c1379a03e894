"""Text work on comments and names: terms, vandalism flags, masking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.functions import is_address, salted_hash
from changestream.operators.editors import top_k
from changestream.operators.pages import with_sizes
from changestream.operators.rollup import CHANGES_CTE_SQL, changes
from changestream.schemas import RAW_COLUMNS, RAW_KEY

# A term is a maximal run of Unicode letters and decimal digits.
TERM_PATTERN = r"[\p{L}\p{Nd}]+"


def comment_terms(raw: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent comment terms per wiki.

    A comment's terms are sorted, so that the first of equal ones can be told
    from the rest; one count by term then gives both occurrences and changes.
    """
    found = F.regexp_extract_all(F.col("comment"), F.lit(TERM_PATTERN), 0)
    c = changes(raw).where(F.col("comment").isNotNull()).select(
        "wiki", F.array_sort(F.transform(found, F.lower)).alias("terms")
    )
    before = F.concat(F.array(F.lit(None).cast("string")), F.col("terms"))
    pairs = F.explode(F.arrays_zip(F.col("terms").alias("term"), before.alias("before"))).alias("pair")
    terms = c.select("wiki", pairs).select("wiki", "pair.*").where(F.col("term").isNotNull())
    per_term = terms.groupBy("wiki", "term").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_if(~F.col("term").eqNullSafe(F.col("before"))).alias("changes")
    )
    ranked = top_k(per_term, ["wiki"], [F.col("occurrences").desc(), F.col("term").asc()], k)
    return ranked.select("wiki", "rank", "term", "occurrences", "changes")


def vandalism_flags(df: DataFrame) -> DataFrame:
    """Adds large_removal, shouting and anonymous flags to raw rows."""
    sized = with_sizes(df)
    old, new = F.col("len_old"), F.col("len_new")
    large = F.coalesce(
        old.isNotNull() & new.isNotNull() & (old >= 1000) & (new * 10 <= old), F.lit(False)
    )
    comment = F.coalesce(F.col("comment"), F.lit(""))
    upper = F.length(F.regexp_replace(comment, r"[^\p{Lu}]", ""))
    shouting = (upper >= 8) & ~comment.rlike(r"\p{Ll}")
    return sized.withColumns(
        {"large_removal": large, "shouting": shouting, "anonymous": is_address(F.col("user_name"))}
    )


def vandalism_signals(raw: DataFrame) -> DataFrame:
    """Changes with a large removal or a shouting comment, with their flags."""
    flagged = vandalism_flags(changes(raw))
    return flagged.where(F.col("large_removal") | F.col("shouting")).select(
        *RAW_KEY, "user_name", "large_removal", "shouting", "anonymous"
    )


def mask_identities(raw: DataFrame, salt: str) -> DataFrame:
    """The raw table with editor names replaced by salted SHA-256 hashes.

    The top-level ``user`` of the stored JSON is replaced by the same hash
    when it is a string; the JSON stays compact with sorted keys.
    """
    masked_user = F.when(F.col("user_name").isNotNull(), salted_hash(F.col("user_name"), salt))
    v = F.try_parse_json(F.col("raw_json"))
    top = F.try_variant_get(v, "$", "map<string,variant>")
    user_v = F.try_variant_get(v, "$.user", "variant")
    is_text_user = F.schema_of_variant(user_v) == F.lit("STRING")
    user_text = F.try_variant_get(v, "$.user", "string")
    # A hex digest needs no escaping inside a JSON string.
    hashed = F.parse_json(F.concat(F.lit('"'), salted_hash(user_text, salt), F.lit('"')))
    replaced = F.transform_values(
        top, lambda key, value: F.when(key == F.lit("user"), hashed).otherwise(value)
    )
    # Re-parsing sorts the keys again and keeps the JSON compact.
    rebuilt = F.to_json(F.parse_json(F.to_json(replaced)))
    raw_json = F.when(is_text_user, rebuilt).otherwise(F.col("raw_json"))
    return raw.withColumns({"user_name": masked_user, "raw_json": raw_json}).select(*RAW_COLUMNS)


# Reference SQL (DuckDB, tables as views under their names) -----------------

COMMENT_TERMS_SQL = f"""WITH {CHANGES_CTE_SQL},
terms AS (
    SELECT wiki, row_id, term, count(*) AS n
    FROM (SELECT wiki, row_number() OVER () AS row_id,
                 lower(unnest(regexp_extract_all(comment, '[\\pL\\p{{Nd}}]+'))) AS term
          FROM changes WHERE comment IS NOT NULL)
    GROUP BY ALL)
SELECT wiki, rank, term, occurrences, changes FROM (
    SELECT wiki, term, CAST(sum(n) AS BIGINT) AS occurrences, count(*) AS changes,
           CAST(row_number() OVER (PARTITION BY wiki ORDER BY sum(n) DESC, term) AS INTEGER) AS rank
    FROM terms GROUP BY wiki, term)
WHERE rank <= 20"""
