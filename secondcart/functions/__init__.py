"""Date, geographic and numeric column expressions. All run natively in the JVM."""
