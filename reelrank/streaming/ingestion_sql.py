"""DuckDB SQL batch equivalent of the final output of ``stream_latest_ratings``."""

from reelrank.plans.inputs_sql import VALID_UPDATES_CTE, IS_LATEST

STREAM_LATEST_RATINGS = f"""
WITH {VALID_UPDATES_CTE} SELECT user_id, item_id, rating, ts FROM feed QUALIFY {IS_LATEST}"""
