"""Defaults shared by the jobs.

The window length, slot count, alert factor and the fleet label match the
legacy model files and alert lines, so profiles stay interchangeable with
them; the rest are this library's own choices.
"""

# One-minute tumbling windows; the slot is the window's minute of the hour
# modulo 24, so a profile holds 24 cyclic slots.
WINDOW = "1 minute"
NUM_SLOTS = 24

# A total alerts when it exceeds three times its learned baseline.
THRESHOLD = 3

# Label of the fleet-wide ("neighbourhood") series: id "aggregated", type "model".
GLOBAL_ID = "aggregated"
GLOBAL_TYPE = "model"
GLOBAL_KEY = f"{GLOBAL_ID}.{GLOBAL_TYPE}"

# Scopes of a series.
SCOPE_GLOBAL = "global"
SCOPE_ENTITY = "entity"

# Readings are exact decimals: 6 fractional digits, magnitude below 1e12.
VALUE_TYPE = "decimal(18,6)"
TOTAL_TYPE = "decimal(28,6)"

# Lateness allowed to a stream before a window closes.
WATERMARK = "1 minute"
HOURLY_WATERMARK = "1 hour"

# Reasons written to the quarantine (rejects) tables.
MALFORMED_JSON = "malformed_json"
MISSING_ATTRIBUTES = "missing_attributes"
MISSING_VALUE = "missing_value"
INVALID_NUMBER = "invalid_number"
