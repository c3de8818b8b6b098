SELECT * FROM ${stamped_store_traffic}
