"""Row filters and column masks applied at query time.

Roles are a small lookup table keyed by user. A filter is a semi join against
the roles of one user, so no fact row is ever repeated, however many role
rows grant it. These are query-time transforms, not a storage boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL_ROWS_ROLES = ("admin", "analyst")
VIEWER_ROLE = "constructor_viewer"


def normalize_email(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def user_roles_of(roles: DataFrame, user: Column | str) -> DataFrame:
    u = F.lit(user) if isinstance(user, str) else user
    return roles.where(normalize_email("user_email") == normalize_email(u))


def row_filter(df: DataFrame, roles: DataFrame, user: Column | str, key: str = "constructor_id") -> DataFrame:
    """Admins and analysts see every row; viewers the rows of their teams; others nothing.

    Whether the user sees everything is a scalar subquery over the user's role
    rows; team membership is an equi-join against the user's distinct teams,
    which are few. Each fact row is scanned once and kept at most once.
    """
    mine = user_roles_of(roles, user)
    sees_all = mine.select(F.max(F.col("role").isin(*ALL_ROWS_ROLES))).scalar()
    teams = (
        mine.where((F.col("role") == VIEWER_ROLE) & F.col("constructor_id").isNotNull())
        .select(F.col("constructor_id").alias("__team")).distinct()
    )
    flagged = df.join(teams, df[key] == teams["__team"], "left")
    return flagged.where(F.coalesce(sees_all, F.lit(False)) | F.col("__team").isNotNull()).drop("__team")


def is_admin(roles: DataFrame, user: Column | str) -> Column:
    """Scalar: whether the user holds an admin role row."""
    mine = user_roles_of(roles, user)
    return F.coalesce(mine.select(F.max(F.col("role") == "admin")).scalar(), F.lit(False))


def mask_to_year_start(c: str) -> Column:
    return F.make_date(F.year(c), F.lit(1), F.lit(1))


def column_mask(df: DataFrame, roles: DataFrame, user: Column | str, col: str) -> DataFrame:
    """Admins see ``col``; everyone else sees 1 January of its year (NULL stays NULL)."""
    masked = F.when(is_admin(roles, user), F.col(col)).otherwise(mask_to_year_start(col))
    return df.withColumn(col, masked)
