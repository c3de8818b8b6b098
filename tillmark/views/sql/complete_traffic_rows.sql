SELECT * FROM ${traffic_rows}
