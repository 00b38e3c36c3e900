SELECT * EXCLUDE (ticks, position) FROM {measured_bars}
