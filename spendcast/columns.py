"""Column names and split names shared by training tables, scoring tables and logs."""

CUSTOMER_ID = "customer_id"
WINDOW_DATE = "window_date"
LOOKBACK_START = "lookback_start"
LOOKAHEAD_START = "lookahead_start"
LOOKAHEAD_STOP = "lookahead_stop"
FUTURE_VALUE = "future_value"
FUTURE_CLASS = "future_value_classification"
SPLIT = "predefined_split_column"
ROW_STATUS = "row_status"

WINDOW_KEY = (CUSTOMER_ID, WINDOW_DATE)
PERIOD_KEY = (CUSTOMER_ID, LOOKAHEAD_START, LOOKAHEAD_STOP)
WINDOW_COLUMNS = (
    CUSTOMER_ID,
    WINDOW_DATE,
    LOOKBACK_START,
    LOOKAHEAD_START,
    LOOKAHEAD_STOP,
)
# Training table columns that are never used as model features.
RESERVED_COLUMNS = (*WINDOW_COLUMNS, FUTURE_VALUE, FUTURE_CLASS, SPLIT, ROW_STATUS)

DAYS_SINCE_LAST = "days_since_last_transaction"
DAYS_SINCE_FIRST = "days_since_first_transaction"
COUNT_TRANSACTIONS = "count_transactions"
RECENCY_FREQUENCY_COLUMNS = (DAYS_SINCE_LAST, DAYS_SINCE_FIRST, COUNT_TRANSACTIONS)

MODEL_ID = "model_id"
PREDICTED_VALUE = "predicted_value"
CLIPPED_PREDICTION = "future_value_predicted"
RETURN_PROBABILITY = "return_probability"
ACTUAL_VALUE = "actual_value"

TRAIN = "TRAIN"
VALIDATE = "VALIDATE"
TEST = "TEST"
SPLITS = (TRAIN, VALIDATE, TEST)
