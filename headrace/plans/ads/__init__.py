"""Ad-serving pipeline: topic ingestion, landing and click tables, campaign spend and feed health."""
