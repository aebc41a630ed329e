"""Delinquency and portfolio reports built from the cleaned ledger."""

from pyspark.sql import DataFrame, SparkSession

from lendmart.plans import portfolio
from lendmart.queries.inputs import FeedFolder


def loan_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's delinquency history, with monetary amounts as exact decimals."""
    return FeedFolder(spark, data_dir).delinquency


def ever_default_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label whether each loan was 30+ days past due at month 6 on book, and at any point up to then."""
    return portfolio.build_ever_default_labels(loan_delinquency(spark, data_dir))


def vintage_default_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates for each monthly loan vintage by month on book."""
    return portfolio.compute_vintage_curves(loan_delinquency(spark, data_dir))


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month transition rates between delinquency states."""
    return portfolio.compute_roll_rates(loan_delinquency(spark, data_dir))


def roll_rate_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the latest portfolio's delinquency states over the next 12 months using observed roll rates."""
    return portfolio.project_states(loan_delinquency(spark, data_dir))


def portfolio_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly portfolio totals and the share of the balance that is 30+ days past due."""
    return portfolio.portfolio_at_risk(loan_delinquency(spark, data_dir))


def prior_default_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan with the customer's repayment history as of origination."""
    return portfolio.build_prior_default_history(loan_delinquency(spark, data_dir))


def delinquency_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each loan's contiguous delinquency episodes, with their duration, severity and cure status."""
    return portfolio.find_delinquency_episodes(FeedFolder(spark, data_dir).loans)
