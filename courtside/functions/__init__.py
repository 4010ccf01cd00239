"""Column expressions shared by the ingest jobs, models and checks."""

from courtside.functions.expressions import (
    classify_side, clock_parse_failed, clock_to_minutes, composite_key,
    date_epoch_millis, decode_season_id, flag_30_plus, nan_to_null,
    normalize_game_id, request_game_id, season_url,
)
