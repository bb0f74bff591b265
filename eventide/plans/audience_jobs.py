"""Audience reports over the delivered log lines of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import audience, indicators
from eventide.operators.parse import parse_lines, typed_events
from eventide.plans.log_jobs import ALL_DAYS, LOG_ROOT, events_job, lines_table
from eventide.session import stored
from eventide.sources.log_lines import select_log_files, valid
from eventide.tables import read_table


def user_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    return audience.user_sessions(events_job(spark, folder))


def peak_online_users_job(spark: SparkSession, folder: str) -> DataFrame:
    return audience.peak_online_users(user_sessions_job(spark, folder))


def purchase_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    return audience.purchase_funnel(events_job(spark, folder))


def rolling_active_users_job(spark: SparkSession, folder: str) -> DataFrame:
    return audience.rolling_active_users(events_job(spark, folder))


def retention_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    log = stored(events_job(spark, folder).select("time_ms", "date", "type", "aid", "uid", "tid"), "events")
    users = indicators.user_table(indicators.select_registrations(log))
    return audience.retention_rates(indicators.retention_of_log(log), users)


def channel_value_job(spark: SparkSession, folder: str) -> DataFrame:
    """Users, buyers and revenue per channel; keeps only registrations and purchases of the log."""
    parsed = typed_events(parse_lines(select_log_files(lines_table(spark, folder), LOG_ROOT, ALL_DAYS)))
    log = valid(parsed.select("path", "byte_pos", "time_ms", "date", "type", "aid", "uid", "tid",
                              F.col("data")["amount"].alias("amount"), "reason"))
    log = stored(log.where(F.col("type").isin(indicators.REGISTER_TYPE, "purchase")), "purchases")
    users = indicators.user_table(indicators.select_registrations(log))
    return audience.channel_value(log.where("type = 'purchase'").select("uid", "time_ms", "amount"), users)


def report_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    return audience.report_drift(events_job(spark, folder), read_table(spark, folder, "daily_report"))
