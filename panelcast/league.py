"""League-specific constants, used as defaults throughout the library."""

# Seasons to load, each mapped to the start year of the previous season.
PRIOR_SEASON = {"20232024": 2022, "20242025": 2023, "20252026": 2024}
SEASONS = tuple(PRIOR_SEASON)

# The season in progress (held out from training) and the season used for scorer search.
CURRENT_SEASON = "20252026"
SEARCH_SEASON = "20242025"

# Start date of the test period used to compare a retrained model with the current one.
TEST_START_DATE = "2026-03-10"

# Codes used in the feeds and season exports.
REGULAR_SEASON = 2
FIVE_ON_FIVE = "5on5"
ALL_SITUATIONS = "all"
HOME, ROAD = "H", "R"
FORWARD_POSITIONS = ("C", "L", "R")

# Rolling window sizes (in games) for short- and long-term form, and the search result limit.
SHORT_FORM, LONG_FORM = 5, 10
MAX_SEARCH_RESULTS = 5

# Club logo URL; %s is the placeholder for the club code.
LOGO_URL_TEMPLATE = "https://assets.league.example/logos/%s_light.svg"

# The label column and the ordered feature columns used by the models.
LABEL = "shots"
MODEL_INPUTS = (
    "shots_rolling_5",
    "shots_rolling_10",
    "shots_rolling_5_std",
    "is_home",
    "opponent_shots_allowed_10",
    "prev_shots_per_game",
    "prev_high_danger_per_game",
    "is_forward",
)

# Features that are stored but not used as model inputs.
UNUSED_FEATURES = ("toi_rolling_5", "prev_xgoals_per_game")
