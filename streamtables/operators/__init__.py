"""DataFrame operators over keyed records; those that look at one record at a time also serve streams."""
