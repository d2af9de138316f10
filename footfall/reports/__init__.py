"""Business reports over the event table, and the job that publishes them."""
