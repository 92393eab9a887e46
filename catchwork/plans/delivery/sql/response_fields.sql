SELECT response_id, uuid, error FROM judged_responses
