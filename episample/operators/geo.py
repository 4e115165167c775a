"""Place imputation and geo coding through the ``places`` dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episample.operators.dims import child_names, place_names

GEO_LEVELS = ("region", "country", "division")
MISSING_TOKENS = ("unknown",)


def exposure_place(df: DataFrame, level: str, tokens=MISSING_TOKENS) -> Column:
    """``<level>_exposure``, or ``<level>`` where the exposure is blank or a missing token."""
    e = F.col(f"{level}_exposure")
    missing = e.isNull() | (F.trim(e) == "") | F.lower(e).isin([t.lower() for t in tokens])
    return F.when(missing, F.col(level)).otherwise(e)


def impute_exposure(df: DataFrame, levels=GEO_LEVELS, tokens=MISSING_TOKENS) -> DataFrame:
    """Fill missing exposure places from the sampling place; absent columns are skipped."""
    cols = {f"{lv}_exposure": exposure_place(df, lv, tokens) for lv in levels
            if lv in df.columns and f"{lv}_exposure" in df.columns}
    return df.withColumns(cols) if cols else df


def resolve_code(df: DataFrame, col: str, places: DataFrame, kind: str = "country",
                 out: str = "code", default: str | None = "",
                 overrides: dict[str, str] | None = None) -> DataFrame:
    """Name to place code: overrides, else the exact trimmed name of that kind, else default."""
    names = place_names(places, kind).select(
        F.col("name").alias("_rc_name"), F.col("code").alias("_rc_code"))
    key = F.trim(F.col(col))
    joined = df.join(names, key == F.col("_rc_name"), "left")
    code = F.col("_rc_code")
    if overrides:
        table = F.create_map(*[F.lit(x) for kv in overrides.items() for x in kv])
        code = F.coalesce(F.try_element_at(table, key), code)
    if default is not None:
        code = F.coalesce(code, F.lit(default))
    return joined.withColumn(out, code).drop("_rc_name", "_rc_code")


def resolve_child_code(df: DataFrame, col: str, places: DataFrame, parent_col: str,
                       out: str = "code", default: str | None = "",
                       kind: str = "division", parent_kind: str = "country") -> DataFrame:
    """Division name to code, whatever country (``parent_col``) the row belongs to.

    Of several divisions with one name that of the row's own country counts, and where it has
    none the first by code.
    """
    parents = place_names(places, parent_kind).select(
        F.col("name").alias("_rp_name"), F.col("code").alias("_rp_code"))
    first = place_names(places, kind).select(F.col("name").alias("_rf_name"), F.col("code").alias("_rf_code"))
    children = child_names(places, kind).select(
        F.col("parent_code").alias("_rd_parent"), F.col("name").alias("_rd_name"),
        F.col("code").alias("_rd_code"))
    joined = (df.join(parents, F.trim(F.col(parent_col)) == F.col("_rp_name"), "left")
              .join(children, (F.col("_rp_code") == F.col("_rd_parent"))
                    & (F.trim(F.col(col)) == F.col("_rd_name")), "left")
              .join(first, F.trim(F.col(col)) == F.col("_rf_name"), "left"))
    code = F.coalesce("_rd_code", "_rf_code")
    if default is not None:
        code = F.coalesce(code, F.lit(default))
    return joined.withColumn(out, code).drop("_rp_name", "_rp_code", "_rd_parent", "_rd_name", "_rd_code", "_rf_name", "_rf_code")


def resolve_state_code(df: DataFrame, places: DataFrame, country: str, country_code: str,
                       col: str = "division", out: str = "code", default: str = "") -> DataFrame:
    """Divisions of one country to their codes; rows of other countries get NULL."""
    children = child_names(places).filter(F.col("parent_code") == country_code).select(
        F.col("name").alias("_rs_name"), F.col("code").alias("_rs_code"))
    joined = df.join(children, (F.col("country") == country) & (F.trim(F.col(col)) == F.col("_rs_name")), "left")
    code = F.when(F.col("country") == country, F.coalesce(F.col("_rs_code"), F.lit(default)))
    return joined.withColumn(out, code).drop("_rs_name", "_rs_code")


def assign_geo_code(df: DataFrame, places: DataFrame, level: str = "country",
                    place_col: str | None = None, out: str = "code",
                    overrides: dict[str, str] | None = None) -> DataFrame:
    """Code each row by its place at a level; an existing ``code`` column is kept.

    All kinds resolve by name; the row's country only decides between divisions of one name.
    Unresolved places get the blank code.
    """
    if out in df.columns:
        return df
    place_col = place_col or f"{level}_exposure"
    if level == "division":
        return resolve_child_code(df, place_col, places, parent_col="country", out=out)
    return resolve_code(df, place_col, places, kind=level, out=out, overrides=overrides)


def _norm(c: Column) -> Column:
    return F.regexp_replace(F.lower(F.translate(c, "ÀÁÂÃÄÅàáâãäåÈÉÊËèéêëÌÍÎÏìíîïÒÓÔÕÖòóôõöÙÚÛÜùúûüÇçÑñ",
                                                "AAAAAAaaaaaaEEEEeeeeIIIIiiiiOOOOOoooooUUUUuuuuCcNn")),
                            r"[^a-z0-9]", "")


def resolve_code_fuzzy(names: DataFrame, col: str, places: DataFrame, kind: str = "country") -> DataFrame:
    """Best approximate place for names without an exact match.

    Every distinct unresolved name is compared with every place of the kind. The best candidate is the lowest
    (tier, relative distance, code): tier 0 is equality after normalisation, 1 containment,
    2 the edit distance divided by the longer name's length. The distance is returned, so
    that callers can set their own limit. A name gets a NULL code only where turning it into
    any place would change every letter.
    """
    dim = place_names(places, kind)
    exact = dim.select(F.col("name").alias("_e"))
    todo = (names.select(F.trim(F.col(col)).alias("place")).filter(F.col("place") != "")
            .groupBy("place").agg(F.count(F.lit(1)).alias("rows"))
            .join(exact, F.col("place") == F.col("_e"), "left_anti")
            .withColumn("_n", _norm(F.col("place"))))
    dn = dim.select("name", "code", _norm(F.col("name")).alias("_dn"))
    pairs = todo.filter(F.col("_n") != "").select("place", "_n").crossJoin(dn.filter(F.col("_dn") != ""))
    dist = F.levenshtein(F.col("_n"), F.col("_dn"))
    tier = (F.when(F.col("_n") == F.col("_dn"), 0)
            .when((F.least(F.length("_n"), F.length("_dn")) >= 3)
                  & (F.col("_dn").contains(F.col("_n")) | F.col("_n").contains(F.col("_dn"))), 1)
            .otherwise(2))
    best = (pairs.withColumns({"tier": tier, "distance": dist, "relative": dist / F.greatest(F.length("_n"), F.length("_dn"))})
            .filter("relative < 1").groupBy("place").agg(F.min(F.struct("tier", "relative", "code", "name", "distance")).alias("b")))
    return (todo.join(best, "place", "left")
            .select("place", "rows", F.col("b.code").alias("code"), F.col("b.name").alias("matched_name"),
                    F.col("b.tier").alias("tier"), F.col("b.distance").alias("distance")))
