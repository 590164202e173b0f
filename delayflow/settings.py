"""Constants shared by the jobs.

Values that define results (label bounds, step size, split salt and
threshold, landing-batch epoch) live here so every job agrees on them.
"""

# Refined visits are fit for training when LABEL_LOW < label < LABEL_HIGH (both strict).
LABEL_LOW = 0.0
LABEL_HIGH = 1_500_000.0

# Online linear model: one gradient step of this size per micro-batch.
STEP_SIZE = 0.01

# Repeatable 70/30 split: md5 prefix of the salted row text below this value means "train".
SPLIT_SALT = "42"
TEST_SALT = "43"
SPLIT_THRESHOLD = "b3333333"

# Landing micro-batch of a message: floor((epoch_seconds - BATCH_EPOCH) / BATCH_SECONDS).
BATCH_EPOCH = 1772409600
BATCH_SECONDS = 10

# Feature order of the online model's nine-element vector.
MODEL_FEATURES = (
    "routeId", "stopId", "month", "dayOfWeek", "hour", "alert", "temperature", "precipitation", "visibility",
)

# Feature order of the regression tree's eleven-element vector.
TREE_FEATURES = (
    "routeId", "stopId", "month", "dayOfWeek", "hour",
    "temperature", "humidity", "pressure", "rain", "snow", "visibility",
)
