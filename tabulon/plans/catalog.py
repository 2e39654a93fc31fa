"""All batch reports by name, grouped by the tables they read.

Used by the scheduled bundle runs, and by anyone who wants to run a report
by name.  Each entry maps a report name to ``fn(spark, root) -> DataFrame``;
:data:`REPORT_SQL` maps report names to the DuckDB statement stating the same
result, where one exists.
"""

from __future__ import annotations

from tabulon.plans import (
    app_events, audit, bikes, charts, customers, hotels, hr, rentals, sales, shipments, shop, visits,
)

HR_REPORTS = {
    "department_top_salary_gap": hr.department_top_salary_gap,
    "department_top_salary_gap_lower": hr.department_top_salary_gap_lower,
    "current_salary_per_employee": hr.current_salary_per_employee,
    "max_salary_per_employee_version": hr.max_salary_per_employee_version,
    "department_gap_on_current_salaries": hr.department_gap_on_current_salaries,
    "top_earner_titles": hr.top_earner_titles,
    "top_earner_titles_all_workers": hr.top_earner_titles_all_workers,
    "salary_vs_department_avg": hr.salary_vs_department_avg,
    "above_department_avg": hr.above_department_avg,
    "department_headcount_by_location": hr.department_headcount_by_location,
    "dept_joins_since_date": hr.dept_joins_since_date,
    "dept_joins_from_month": hr.dept_joins_from_month,
    "dept_joins_from_month_one": hr.dept_joins_from_month_one,
    "wage_band_outliers": hr.wage_band_outliers,
    "job_title_pattern_match": hr.job_title_pattern_match,
    "top_paid_worker_per_department": hr.top_paid_worker_per_department,
    "current_title_per_worker": hr.current_title_per_worker,
    "distinct_staff_rows": hr.distinct_staff_rows,
    "worker_title_listing": hr.worker_title_listing,
    "department_joins_by_year_running": hr.department_joins_by_year_running,
    "monthly_payroll_by_department": hr.monthly_payroll_by_department,
    "salary_corrections_per_employee": hr.salary_corrections_per_employee,
    "pay_periods_per_employee": hr.pay_periods_per_employee,
}

OTHER_REPORTS = {
    "customer_order_listing": shop.customer_order_listing,
    "orders_for_named_customers": shop.orders_for_named_customers,
    "orders_for_named_customers_all": shop.orders_for_named_customers_all,
    "city_avg_order_cost": shop.city_avg_order_cost,
    "city_avg_order_cost_all_cities": shop.city_avg_order_cost_all_cities,
    "top_products_revenue_h1": shop.top_products_revenue_h1,
    "customers_email_missing_cities": shop.customers_email_missing_cities,
    "customers_with_item_order": shop.customers_with_item_order,
    "monthly_revenue_per_product": shop.monthly_revenue_per_product,
    "distinct_customers": shop.distinct_customers,
    "customer_order_counts": shop.customer_order_counts,
    "monthly_distinct_customers": shop.monthly_distinct_customers,
    "monthly_distinct_users": app_events.monthly_distinct_users,
    "distinct_users_by_day_of_month": app_events.distinct_users_by_day_of_month,
    "distinct_users_by_year": app_events.distinct_users_by_year,
    "approx_monthly_distinct_users": app_events.approx_monthly_distinct_users,
    "event_name_counts": app_events.event_name_counts,
    "device_event_counts_ignore_case": app_events.device_event_counts_ignore_case,
    "device_event_counts_exact": app_events.device_event_counts_exact,
    "hot_user_event_share": app_events.hot_user_event_share,
    "user_last_seen": app_events.user_last_seen,
    "user_last_event": app_events.user_last_event,
    "bike_last_trip": bikes.bike_last_trip,
    "bike_last_return": bikes.bike_last_return,
    "monthly_distinct_bikes": bikes.monthly_distinct_bikes,
    "bike_trip_counts": bikes.bike_trip_counts,
    "top_position_counts": charts.top_position_counts,
    "artist_appearances_by_id": charts.artist_appearances_by_id,
    "artist_appearances_by_track": charts.artist_appearances_by_track,
    "artist_track_count": charts.artist_track_count,
    "track_streams_by_month": charts.track_streams_by_month,
    "monthly_distinct_shipments": shipments.monthly_distinct_shipments,
    "monthly_distinct_shipments_text_dates": shipments.monthly_distinct_shipments_text_dates,
    "manifest_date_parse_failures": shipments.manifest_date_parse_failures,
    "approx_monthly_distinct_shipments": shipments.approx_monthly_distinct_shipments,
    "listing_room_averages": rentals.listing_room_averages,
    "listing_room_averages_window": rentals.listing_room_averages_window,
    "top_listing_in_type": rentals.top_listing_in_type,
    "hotel_score_histogram": hotels.hotel_score_histogram,
    "hotel_score_histograms": hotels.hotel_score_histograms,
    "low_scored_reviews_for_hotel": hotels.low_scored_reviews_for_hotel,
    "hotel_avg_score": hotels.hotel_avg_score,
    "reviews_per_nationality": hotels.reviews_per_nationality,
    "trip_duration_by_member_type": bikes.trip_duration_by_member_type,
    "weekly_active_users": app_events.weekly_active_users,
    "duplicate_customer_accounts": customers.duplicate_customer_accounts,
    "customer_rfm_scores": customers.customer_rfm_scores,
    "order_cohort_retention": customers.order_cohort_retention,
    "products_bought_together": customers.products_bought_together,
    "clean_event_log": visits.clean_event_log,
    "user_sessions": visits.user_sessions,
    "checkout_funnel": visits.checkout_funnel,
    "daily_peak_trips": bikes.daily_peak_trips,
    "longest_chart_runs": charts.longest_chart_runs,
    "hotel_complaint_words": hotels.hotel_complaint_words,
    "ab_test_results": visits.ab_test_results,
    "station_bikes_by_hour": bikes.station_bikes_by_hour,
    "daily_chart_moves": charts.daily_chart_moves,
    "sales_totals_all_levels": sales.sales_totals_all_levels,
    "product_recommendations": sales.product_recommendations,
    "product_demand_forecast": sales.product_demand_forecast,
    "table_quality_audit": audit.table_quality_audit,
}

ALL_REPORTS = {**HR_REPORTS, **OTHER_REPORTS}

# Estimated counts; they are compared with their exact twins, not with SQL.
APPROXIMATE = {
    "approx_monthly_distinct_users": "monthly_distinct_users",
    "approx_monthly_distinct_shipments": "monthly_distinct_shipments",
}


def _sql_of(name: str) -> str | None:
    for module in (hr, shop, app_events, bikes, charts, shipments, rentals, hotels, customers, visits, sales):
        sql = getattr(module, f"{name.upper()}_SQL", None)
        if sql is not None:
            return sql
    return None


REPORT_SQL = {name: sql for name in ALL_REPORTS if (sql := _sql_of(name)) is not None}
