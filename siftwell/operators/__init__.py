"""DataFrame-to-DataFrame transformations, independent of where their input is stored.

Parameters are named for the rows they take:

    messages    raw deliveries: message_id, payload, publish_time, receive_time
    deliveries  valid deliveries, as returned by ``messages.parse_reviews``
    reviews     archived reviews: url, score, post_time, processing_time
    scores      rows of the hourly table: url, num_reviews, avg_score, date
    lines       lines of text: raw_line, and for some operators line_id or file_path
    export      log lines with their file_hour
    routed      log lines read from service folders: category, file_hour, raw_line
    known       registered category names: category
"""
