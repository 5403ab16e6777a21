"""Names of the warehouse tables that the jobs write to."""

RAW_ORDERS = "raw_orders"
BAD_ORDER_LINES = "bad_order_lines"
ORDERS = "orders"
WEB_TRANSACTIONS = "web_transactions"
TRANSACTIONS = "transactions"
SYNTHETIC_TRANSACTIONS = "synthetic_transactions"

DATA_SUMMARY = "data_summary"
TRAINING = "training_table"
REFRESHED_TRAINING = "refreshed_training_table"
SCORING = "scoring_table"
SCORING_HISTORY = "scoring_history"

LEADERBOARDS = "leaderboards"
STAGE_REPORTS = "stage_reports"
EVALUATIONS = "evaluations"
PREDICTION_BINS = "prediction_bins"
BACKTEST_ERRORS = "backtest_errors"
BACKTEST_METRICS = "backtest_metrics"
BACKTEST_HISTOGRAM = "backtest_histogram"

# The two prediction logs: rounded ``predicted_value`` and clipped ``future_value_predicted``.
PREDICTIONS = "predictions"
BATCH_PREDICTIONS = "batch_predictions"
CURRENT_PREDICTIONS = "current_predictions"
# Classifiers log ``return_probability`` separately from the value predictions.
PROBABILITIES = "return_probabilities"
# Records the model and input row count of each scheduled run.
SCORING_RUNS = "scoring_runs"

SETTINGS_FILE = "settings.json"
