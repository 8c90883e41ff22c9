"""Column names and the fixed settings of the click-log preset."""

from __future__ import annotations

# Raw labelled clicks, in file order.
TRAIN_COLUMNS = ["ip", "app", "device", "os", "channel", "click_time",
                 "attributed_time", "is_attributed"]
# Raw unlabelled clicks, in file order.
TEST_COLUMNS = ["click_id", "ip", "app", "device", "os", "channel", "click_time"]
# Columns that identify one delivered click of the labelled table once the
# conversion time is dropped.
TRAIN_DEDUP_COLUMNS = ["ip", "app", "device", "os", "channel", "click_time",
                       "is_attributed"]
CATEGORY_COLUMNS = ["app", "device", "os", "channel"]
TIME_FEATURES = ["time_index", "second_of_minute", "minute_of_hour",
                 "hour_of_day", "day_of_month"]
# Numeric part of the assembled feature vector, in order; the four one-hot
# vectors of CATEGORY_COLUMNS follow.
NUMERIC_FEATURES = ["ip", "time_index", "second_of_minute", "minute_of_hour",
                    "hour_of_day", "day_of_month", "click_count", "ip_click_count"]
COMPOSITE_COUNT_KEYS = ["ip", "device", "app"]

# Featurized rows: raw ids, time parts and the two activity counts.
FEATURED_TRAIN_COLUMNS = ["ip", "app", "device", "os", "channel", *TIME_FEATURES,
                          "click_count", "ip_click_count", "is_attributed"]
FEATURED_TEST_COLUMNS = ["click_id", "ip", "app", "device", "os", "channel",
                         *TIME_FEATURES, "click_count", "ip_click_count"]

# Model settings of the weighted logistic regression and the forest.
SPLIT_SEED = 1234
FIT_WEIGHTS = (0.66, 0.34)
LOGISTIC_PARAMS = dict(maxIter=10, regParam=0.0, elasticNetParam=0.0,
                       standardization=True)
FOREST_PARAMS = dict(numTrees=200, maxDepth=20)

# Raw table schemas the jobs expect, as Spark SQL type names.
EXPECTED_SCHEMAS = {
    "train_clicks": [("ip", "bigint"), ("app", "int"), ("device", "int"),
                     ("os", "int"), ("channel", "int"),
                     ("click_time", "timestamp"),
                     ("attributed_time", "timestamp"),
                     ("is_attributed", "int")],
    "test_clicks": [("click_id", "bigint"), ("ip", "bigint"), ("app", "int"),
                    ("device", "int"), ("os", "int"), ("channel", "int"),
                    ("click_time", "timestamp")],
    "holdout_scores": [("row_id", "bigint"), ("label", "int"),
                       ("logistic_score", "double"),
                       ("forest_score", "double"), ("fold", "string")],
    "score_lines": [("line_no", "bigint"), ("line", "string")],
    "test_labels": [("click_id", "bigint"), ("is_attributed", "int"),
                    ("attributed_time", "timestamp")],
}
