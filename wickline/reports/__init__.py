"""Platform health reports for feeds, the topic, the lake and stored results."""
