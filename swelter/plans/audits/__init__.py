"""Data quality audits for topics, stored facts and sensors."""
