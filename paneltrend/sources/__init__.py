"""Readers and writers: bulletins, landing folder, topic, stats table and region shapes."""
