"""Schema of the standard pickup record that every feed is converted to."""

STANDARD_COLUMNS = ("datetime", "street_address", "city", "state", "source")
ADDRESS_COLUMNS = ("street_address", "city", "state")

# Lineage columns: the record's source file and that file's arrival time.
DELIVERY_COLUMNS = ("file_name", "received_at")

STANDARD_SCHEMA = "datetime timestamp_ntz, street_address string, city string, state string, source string"
DELIVERY_SCHEMA = "file_name string, received_at timestamp_ntz"
