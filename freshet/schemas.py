"""Column names and schemas for the library's datasets."""

SETTINGS = ("setting1", "setting2", "setting3")
SENSORS = tuple(f"s{number}" for number in range(1, 22))
READINGS = SETTINGS + SENSORS

# Features of a single time step in a window, in the order that sequence models expect.
STEP_FEATURES = (*SETTINGS, "cycle", *SENSORS)

IMAGE_SHAPE = (28, 28, 1)
IMAGE_CLASSES = 10

CENSUS_FIELDS = {
    "age": "int",
    "workclass": "string",
    "education": "string",
    "marital_status": "string",
    "occupation": "string",
    "capital_gain": "double",
    "capital_loss": "double",
    "hours_per_week": "int",
    "native_country": "string",
    "income_bracket": "string",
}

WINE_FEATURES = (
    "acidity",
    "volatility",
    "citrus",
    "sugar",
    "salt",
    "free_sulfur",
    "total_sulfur",
    "density",
    "ph",
    "sulfate",
    "alcohol",
)
WINE_FIELDS = {**dict.fromkeys(WINE_FEATURES, "double"), "quality": "int"}


def to_ddl(fields: dict[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


TELEMETRY_SCHEMA = "unit_id bigint, cycle bigint, " + to_ddl(
    dict.fromkeys(READINGS, "double")
)
TRUTH_LINES_SCHEMA = "line_no bigint, line string"
TRUTH_SCHEMA = "unit_id bigint, more bigint"
FEED_SCHEMA = "datagram_id bigint, source string, sent_at timestamp, payload string"
IMAGES_SCHEMA = "sample_id bigint, origin string, pixels array<smallint>, label int"
MESSAGES_SCHEMA = "message_id bigint, topic string, sent_at timestamp, payload string"
CENSUS_SCHEMA = "row_id bigint, " + to_ddl(CENSUS_FIELDS)
LINES_SCHEMA = "line_id bigint, line string"
MODEL_VERSIONS_SCHEMA = (
    "model_name string, model_version int, run_id string, created_at timestamp, description string, task string, "
    "weights array<array<double>>, bias array<double>, hidden_weights array<array<double>>, hidden_bias array<double>"
)
TRIALS_SCHEMA = (
    "trial_id bigint, experiment_id bigint, model_name string, run_id string, status string, params string, "
    "loss double, fold_losses array<array<double>>"
)
SCORED_SAMPLES_SCHEMA = "score_id bigint, model_name string, model_version int, task string, label double, outputs array<double>"
