"""Every job of the library by name, for the command line and for tests."""

from __future__ import annotations

from meterwise.plans import combined, daily_totals, features, forecasting, holidays, importance, loading, model_inputs, profiles, site_checks, splits, weather
from meterwise.streaming import daily, enrich, upsert

JOBS = {
    "site_local_hour_profile": combined.site_local_hour_profile,
    "combine_training_data": combined.combine_training_data,
    "combine_test_data": combined.combine_test_data,
    "forecast_request_coverage": combined.forecast_request_coverage,
    "load_readings": loading.load_readings,
    "load_requests": loading.load_requests,
    "load_buildings": loading.load_buildings,
    "load_weather": loading.load_weather,
    "validate_readings": loading.validate_readings,
    "dedupe_readings": loading.dedupe_readings,
    "zero_reading_runs": loading.zero_reading_runs,
    "narrow_types_report": loading.narrow_types_report,
    "category_levels": loading.category_levels,
    "preview_rows": loading.preview_rows,
    "sample_readings": loading.sample_readings,
    "holiday_calendar": loading.holiday_calendar,
    "hourly_weather_grid": weather.hourly_weather_grid,
    "fill_weather": weather.fill_weather,
    "fill_test_weather": weather.fill_test_weather,
    "weather_lags": weather.weather_lags,
    "filled_weather_lags": weather.filled_weather_lags,
    "learn_site_offsets": weather.learn_site_offsets,
    "learn_site_offsets_all_ties": weather.learn_site_offsets_all_ties,
    "hourly_temperature_profile": weather.hourly_temperature_profile,
    "compare_weather_datasets": weather.compare_weather_datasets,
    "null_profile": weather.null_profile,
    "weather_time_coverage": weather.weather_time_coverage,
    "mahalanobis_weather": weather.mahalanobis_weather,
    "weather_features": weather.weather_features,
    "weather_gap_runs": weather.weather_gap_runs,
    "daily_mean": profiles.daily_mean,
    "daily_mean_by_meter": profiles.daily_mean_by_meter,
    "daily_mean_by_site": profiles.daily_mean_by_site,
    "daily_mean_by_meter_use": profiles.daily_mean_by_meter_use,
    "daily_mean_by_time_segment": profiles.daily_mean_by_time_segment,
    "daily_mean_by_day_flag": profiles.daily_mean_by_day_flag,
    "daily_mean_by_precip_bin": profiles.daily_mean_by_precip_bin,
    "daily_mean_by_floor_bin": profiles.daily_mean_by_floor_bin,
    "daily_entity_vs_rest": profiles.daily_entity_vs_rest,
    "top_steam_buildings": profiles.top_steam_buildings,
    "top_precip_values": profiles.top_precip_values,
    "entity_profile": profiles.entity_profile,
    "median_comparison": profiles.median_comparison,
    "semi_join_cohort": profiles.semi_join_cohort,
    "site_steam_peers": profiles.site_steam_peers,
    "cohort_comparison": profiles.cohort_comparison,
    "tag_problems": profiles.tag_problems,
    "problem_share": profiles.problem_share,
    "reading_coverage": profiles.reading_coverage,
    "box_summary_daily_by_meter": profiles.box_summary_daily_by_meter,
    "box_summary_floor_area": profiles.box_summary_floor_area,
    "approx_reading_quantiles": profiles.approx_reading_quantiles,
    "building_features": features.building_features,
    "local_time_features": features.local_time_features,
    "quantile_bins": features.quantile_bins,
    "daily_mean_by_area_bin": features.daily_mean_by_area_bin,
    "daily_area_by_age_bin": features.daily_area_by_age_bin,
    "feature_roles": features.feature_roles,
    "categorical_labels": features.categorical_labels,
    "build_features": features.build_features,
    "build_test_features": model_inputs.build_test_features,
    "select_features": model_inputs.select_features,
    "feature_drift": model_inputs.feature_drift,
    "feature_importance": importance.feature_importance,
    "daily_mean_by_feature_bin": model_inputs.daily_mean_by_feature_bin,
    "meter_reading_outliers": model_inputs.meter_reading_outliers,
    "quantile_bin_edges": features.quantile_bin_edges,
    "approx_quantile_bin_edges": features.approx_quantile_bin_edges,
    "feature_histograms": features.feature_histograms,
    "histogram": features.histogram,
    "grouped_histogram_raw": features.grouped_histogram_raw,
    "grouped_histogram_log": features.grouped_histogram_log,
    "density_summary": features.density_summary,
    "reading_density": features.reading_density,
    "correlation_matrix_base": features.correlation_matrix_base,
    "correlation_matrix_lags": features.correlation_matrix_lags,
    "time_split_train": splits.time_split_train,
    "time_split_holdout": splits.time_split_holdout,
    "split_summary": splits.split_summary,
    "forecast_readings": forecasting.forecast_readings,
    "refresh_daily_totals": daily_totals.refresh_daily_totals,
    "site_outages": site_checks.site_outages,
    "rain_effect": site_checks.rain_effect,
    "temperature_response": site_checks.temperature_response,
    "energy_benchmark": site_checks.energy_benchmark,
    "stored_daily_means": daily_totals.stored_daily_means,
    "holiday_effect": holidays.holiday_effect,
    "stream_upsert_readings": upsert.stream_upsert_readings,
    "stream_daily_meter_means": daily.stream_daily_meter_means,
    "stream_enrich_readings": enrich.stream_enrich_readings,
}
