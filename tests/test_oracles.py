"""Each job with a reference SQL file is compared with DuckDB as a bag of rows."""

import pytest

from paddock.jobs import articles, cdc, governance, ingest, layout, push, qa, quality, star, streams, weather, withdrawals
from tests.compare import SQL_DIR, assert_same_bag, sql_text

JOBS = {
    "silver_results": star.silver_results,
    "qa_log_usage": qa.qa_log_usage,
    "recent_requests": qa.recent_requests,
    "snapshot_as_of": cdc.snapshot_as_of,
    "race_weather_mean": weather.race_weather_mean,
    "last_user_message": qa.last_user_message,
    "duplicate_audit": push.duplicate_audit,
    "one_current_version": quality.one_current_version,
    "silver_races": star.silver_races,
    "dim_race": star.dim_race,
    "silver_circuits": star.silver_circuits,
    "dim_circuit": star.dim_circuit,
    "silver_constructors": star.silver_constructors,
    "dim_constructor": star.dim_constructor,
    "dim_driver": star.dim_driver,
    "fact_results": star.fact_results,
    "agg_constructor_season": star.agg_constructor_season,
    "agg_driver_season": star.agg_driver_season,
    "agg_driver_circuit": star.agg_driver_circuit,
    "driver_standing": star.driver_standing,
    "ingest_rescued_data": ingest.ingest_rescued_data,
    "constructor_standing": star.constructor_standing,
    "circuit_stats": star.circuit_stats,
    "race_results_board": star.race_results_board,
    "start_vs_finish": star.start_vs_finish,
    "top_constructors_by_wins": star.top_constructors_by_wins,
    "top_drivers_per_circuit": star.top_drivers_per_circuit,
    "orphan_keys": quality.orphan_keys,
    "quarantine_results": star.quarantine_results,
    "driver_weather_analytics": weather.driver_weather_analytics,
    "wet_driver_groups": weather.wet_driver_groups,
    "change_feed_diff": cdc.change_feed_diff,
    "apply_row_edits": cdc.apply_row_edits,
    "role_visibility_audit": governance.role_visibility_audit,
    "sprint_results_silver": star.sprint_results_silver,
    "pushed_results_upsert": push.pushed_results_upsert,
    "withdraw_files": withdrawals.withdraw_files,
    "ingest_typed_contract": push.ingest_typed_contract,
    "driver_scd2_merge": ingest.driver_scd2_merge,
    "evolve_append": layout.evolve_append,
    "rename_drop_columns": layout.rename_drop_columns,
    "volume_drop_alert": quality.volume_drop_alert,
    "answers_pivot": qa.answers_pivot,
    "encode_json_events": layout.encode_json_events,
    "gold_constraints": quality.gold_constraints,
    "gold_declarative_checks": quality.gold_declarative_checks,
    "quality_gate": quality.quality_gate,
    "reconcile_measures": quality.reconcile_measures,
    "reconcile_counts": quality.reconcile_counts,
    "customer_cdc_load": cdc.customer_cdc_load,
    "profile_tables": quality.profile_tables,
    "cdc_catchup_history": cdc.cdc_catchup_history,
    "results_bronze_stream": streams.results_bronze_stream,
    "article_ingest": streams.article_ingest_stream,
    "silver_drivers_prepared": streams.silver_drivers_prepared,
    "driver_history_scd2": streams.driver_history_scd2_stream,
    "clean_article_text": articles.clean_article_text,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(p.stem for p in SQL_DIR.glob("*.sql")))
def test_matches_reference_sql(spark, name, folder):
    from tests.conftest import data_root

    root = f"{data_root()}/{folder}"
    assert_same_bag(JOBS[name](spark, root), root, sql_text(name))
