"""Reading the captured-page store and the list of requested sites."""
