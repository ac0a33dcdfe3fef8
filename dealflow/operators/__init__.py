"""DataFrame -> DataFrame operators over reports and deals."""
