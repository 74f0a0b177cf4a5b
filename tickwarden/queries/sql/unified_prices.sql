SELECT * EXCLUDE (feed) FROM {_pooled}
